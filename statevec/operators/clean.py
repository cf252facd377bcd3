"""Raw rows to clean observations: validation, derivation, deduplication.

Everything here is lazy: no operator triggers an action, so a caller can
chain them and Spark plans the whole build as one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from statevec.functions import columns as C
from statevec.functions import rules as R
from statevec.schemas import BRONZE_COLUMNS, SILVER_COLUMNS, SILVER_KEY

# The capture box the feed was queried with: latitude 25 to 50, longitude
# -125 to -65 (lat_min, lat_max, lon_min, lon_max).
DEFAULT_BOX = (25.0, 50.0, -125.0, -65.0)

# Survivor order of the clean table: earliest snapshot, then earliest load,
# then the smallest remaining columns in output order, nulls last.
SILVER_SURVIVOR_ORDER = ["snapshot_ts", "ingested_at"] + [
    c for c in SILVER_COLUMNS if c not in SILVER_KEY + ["snapshot_ts", "ingested_at"]
]


def filter_bbox(
    df: DataFrame,
    lat_min: float = DEFAULT_BOX[0],
    lat_max: float = DEFAULT_BOX[1],
    lon_min: float = DEFAULT_BOX[2],
    lon_max: float = DEFAULT_BOX[3],
) -> DataFrame:
    """Keep positions inside a box, bounds included; null and NaN drop out.

    An inverted box is an error rather than an empty result.
    """
    if lat_min > lat_max or lon_min > lon_max:
        raise ValueError(
            f"inverted box: latitude {lat_min}..{lat_max}, longitude {lon_min}..{lon_max}"
        )
    lat, lon = F.col("latitude"), F.col("longitude")
    return df.where(
        lat.between(F.lit(float(lat_min)), F.lit(float(lat_max)))
        & lon.between(F.lit(float(lon_min)), F.lit(float(lon_max)))
    )


def require_aircraft_id(df: DataFrame) -> DataFrame:
    """Drop rows without an aircraft address (an empty one passes)."""
    return df.where(F.col("icao24").isNotNull())


def require_position(df: DataFrame) -> DataFrame:
    """Drop rows missing either coordinate."""
    return df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def require_coordinate_range(df: DataFrame) -> DataFrame:
    """Keep coordinates inside the world's ranges, bounds included; NaN fails."""
    return df.where(
        F.col("latitude").between(F.lit(R.LAT_RANGE[0]), F.lit(R.LAT_RANGE[1]))
        & F.col("longitude").between(F.lit(R.LON_RANGE[0]), F.lit(R.LON_RANGE[1]))
    )


def valid_rows(raw: DataFrame) -> DataFrame:
    """Raw rows passing every validation rule."""
    return require_coordinate_range(require_position(require_aircraft_id(raw)))


def derive_clean_columns(valid: DataFrame) -> DataFrame:
    """Normalise and derive the 15 clean columns, in their table order."""
    return valid.select(
        "icao24",
        C.normalize_callsign("callsign").alias("callsign"),
        "origin_country",
        "latitude",
        "longitude",
        "baro_altitude",
        C.meters_to_feet("baro_altitude").alias("altitude_ft"),
        "velocity",
        C.mps_to_kmh("velocity").alias("velocity_kmh"),
        "true_track",
        "vertical_rate",
        "on_ground",
        C.epoch_to_timestamp("last_contact").alias("event_time"),
        C.epoch_to_timestamp("snapshot_time").alias("snapshot_ts"),
        "ingested_at",
    )


def project_silver(df: DataFrame) -> DataFrame:
    """The 15 clean columns, in table order."""
    return df.select(*SILVER_COLUMNS)


def pick_survivors(
    df: DataFrame, key: list[str], order: list[str], output: list[str] | None = None
) -> DataFrame:
    """One row per ``key``: the first row when sorted by ``order`` ascending,
    nulls last (strings by code point, false before true, NaN above numbers).

    ``row_number() == 1`` over a window by key: Spark plans a map-side group
    limit before the one shuffle, so a key repeated many times (a hot
    address sending the same contact again and again) is cut to one row per
    task before anything crosses the network, and rows are shuffled as they
    are. ``order`` must list every non-key column of ``output`` so the pick
    is repeatable.
    """
    output = output or df.columns
    missing = [c for c in output if c not in key and c not in order]
    if missing:
        raise ValueError(f"survivor order does not cover columns {missing}")
    w = Window.partitionBy(*key).orderBy(*[F.asc_nulls_last(c) for c in order])
    ranked = df.withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") == F.lit(1)).select(*output)


def dedup_observations(clean: DataFrame) -> DataFrame:
    """One row per (icao24, event_time), a null event_time being one value.

    The survivor has the earliest snapshot, then the earliest load, then the
    smallest remaining columns in output order (text by code point, false
    before true, nulls last, NaN above numbers), so a rebuild from the same
    raw rows always yields the same table.
    """
    return pick_survivors(clean, SILVER_KEY, SILVER_SURVIVOR_ORDER, SILVER_COLUMNS)


def build_silver(raw: DataFrame) -> DataFrame:
    """Raw history to the clean table: validate, derive, then deduplicate.

    Deduplication comes last, so an invalid row can never displace a valid
    one. One shuffle, on the dedup key.
    """
    return dedup_observations(derive_clean_columns(valid_rows(raw)))


def quality_counts() -> list[Column]:
    """Aggregate columns total, valid and rejected over raw rows."""
    total = F.count(F.lit(1))
    valid = F.count_if(R.is_valid())
    return [total.alias("total"), valid.alias("valid"), (total - valid).alias("rejected")]


def quality_report(raw: DataFrame) -> DataFrame:
    """One row: total raw rows, rows passing validation, and the rest.

    Counted before deduplication, so a repeated valid row counts each time.
    """
    return raw.agg(*quality_counts())


def rule_violation_counts(raw: DataFrame) -> DataFrame:
    """One row per rule with the raw rows breaking it, all four rules always
    present; a row breaking two rules counts under both. One pass, and the
    four counts are then unpivoted."""
    flags = R.rule_flags()
    counts = raw.agg(*[F.count_if(flag).alias(name) for name, flag in flags.items()])
    return counts.unpivot([], list(flags), "rule", "violations").select(
        "rule", F.col("violations").cast("bigint").alias("violations")
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Raw rows breaking any rule, unchanged, plus the first rule they break."""
    reason = R.reject_reason()
    return raw.select(*BRONZE_COLUMNS, reason.alias("reject_reason")).where(
        F.col("reject_reason").isNotNull()
    )
