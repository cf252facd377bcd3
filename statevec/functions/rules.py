"""Validation rules of the clean table.

A raw row is usable when it names an aircraft and carries a position inside
the world's coordinate ranges. The rules are Column predicates so Spark can
push the null checks down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Valid coordinate ranges, bounds included.
LAT_RANGE = (-90.0, 90.0)
LON_RANGE = (-180.0, 180.0)

# Rule names, in the order a rejected row is attributed to its first broken rule.
MISSING_ID = "missing_id"
MISSING_POSITION = "missing_position"
OUT_OF_RANGE = "out_of_range"
LATITUDE_OUT_OF_RANGE = "latitude_out_of_range"
LONGITUDE_OUT_OF_RANGE = "longitude_out_of_range"
RULES = [MISSING_ID, MISSING_POSITION, OUT_OF_RANGE]


def _in_range(c: Column, bounds: tuple[float, float]) -> Column:
    # between() is false for NaN, which is what the rules want.
    return c.between(F.lit(bounds[0]), F.lit(bounds[1]))


def is_valid(prefix: str = "") -> Column:
    """True when the row passes every rule; never null.

    An empty ``icao24`` passes; NaN coordinates fail.
    """
    icao, lat, lon = (F.col(prefix + n) for n in ("icao24", "latitude", "longitude"))
    ok = (
        icao.isNotNull()
        & lat.isNotNull()
        & lon.isNotNull()
        & _in_range(lat, LAT_RANGE)
        & _in_range(lon, LON_RANGE)
    )
    return F.coalesce(ok, F.lit(False))


def rule_flags() -> dict[str, Column]:
    """One boolean per rule, a row may break several.

    The range rules apply only to coordinates that are present, so a missing
    coordinate counts under ``missing_position`` alone.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    return {
        MISSING_ID: F.col("icao24").isNull(),
        MISSING_POSITION: lat.isNull() | lon.isNull(),
        LATITUDE_OUT_OF_RANGE: lat.isNotNull() & ~_in_range(lat, LAT_RANGE),
        LONGITUDE_OUT_OF_RANGE: lon.isNotNull() & ~_in_range(lon, LON_RANGE),
    }


def reject_reason() -> Column:
    """Name of the first rule the row breaks, null when it passes them all."""
    flags = rule_flags()
    return (
        F.when(flags[MISSING_ID], F.lit(MISSING_ID))
        .when(flags[MISSING_POSITION], F.lit(MISSING_POSITION))
        .when(
            flags[LATITUDE_OUT_OF_RANGE] | flags[LONGITUDE_OUT_OF_RANGE],
            F.lit(OUT_OF_RANGE),
        )
    )
