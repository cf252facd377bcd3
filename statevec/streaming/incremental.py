"""Metrics kept current from changes to the clean table.

When a micro-batch rewrites some contact dates, each metric moves by what the
rows of these dates contribute now minus what they contributed before.
Every metric keeps a small state table, one row per group with additive
parts (row counts, exact decimal sums, counts of special values), and its
served table is a projection of that state. The work per micro-batch is
proportional to the rows of the dates it rewrites and the number of groups,
not to the size of the clean table.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from statevec.functions.columns import altitude_band, finish_mean, mean_parts
from statevec.schemas import GOLD_ALTITUDE, GOLD_COUNTRY, GOLD_SNAPSHOT


@dataclass(frozen=True)
class IncrementalMetric:
    """A metric as additive per-row contributions grouped by key."""

    name: str
    keys: Callable[[], list[Column]]
    where: Callable[[], Column]
    parts: Callable[[], dict[str, Column]]
    count_part: str
    finish: Callable[[], dict[str, Column]]

    def contributions(self, rows: DataFrame, sign: int) -> DataFrame:
        """Each row's parts, multiplied by ``sign`` (+1 adds, -1 retracts)."""
        return rows.where(self.where()).select(
            *self.keys(), *[(v * F.lit(sign)).alias(k) for k, v in self.parts().items()]
        )

    def _summed(self, parts: DataFrame) -> DataFrame:
        names = list(self.parts())
        return parts.groupBy(*[c for c in parts.columns if c not in names]).agg(*[F.sum(k).alias(k) for k in names])

    def totals(self, rows: DataFrame, sign: int) -> DataFrame:
        """The contributions of ``rows``, summed by group."""
        return self._summed(self.contributions(rows, sign))

    def advance(self, state: DataFrame | None, retracted: DataFrame, new: DataFrame) -> DataFrame:
        """State after adding ``retracted``, the negative totals of the rows
        that went, and the contributions of ``new`` rows. Groups left with no
        rows drop out."""
        parts = self.contributions(new, 1).unionByName(retracted)
        if state is not None:
            parts = parts.unionByName(state.select(*parts.columns))
        return self._summed(parts).where(F.col(self.count_part) > 0)

    def served_columns(self) -> list[str]:
        """Columns of the served metric table, in order."""
        return list(self.finish())

    def with_served(self, state: DataFrame) -> DataFrame:
        """State rows plus the served metric's columns, computed from them."""
        extra = [c.alias(n) for n, c in self.finish().items() if n not in state.columns]
        return state.select("*", *extra)


def _airborne() -> Column:
    return F.col("on_ground") == F.lit(False)


def _one() -> Column:
    return F.lit(1).cast("bigint")


def _country_parts() -> dict[str, Column]:
    parts = {"flights": _one()}
    for prefix, column, scale in (("alt", "altitude_ft", 0), ("vel", "velocity_kmh", 1)):
        parts.update({f"{prefix}_{k}": v for k, v in mean_parts(column, scale).items()})
    return parts


def _finish_country() -> dict[str, Column]:
    def means(prefix: str, scale: int) -> Column:
        names = ("units", "n", "nan", "pinf", "ninf")
        return finish_mean({k: F.col(f"{prefix}_{k}") for k in names}, scale)

    return {
        "origin_country": F.col("origin_country"),
        "flights": F.col("flights"),
        "avg_altitude_ft": means("alt", 0),
        "avg_velocity_kmh": means("vel", 1),
    }


def _band_keys() -> list[Column]:
    band = altitude_band("altitude_ft")
    return [band["label"].alias("altitude_band"), band["ordinal"].alias("band_order")]


COUNTRY = IncrementalMetric(
    name=GOLD_COUNTRY,
    keys=lambda: [F.col("origin_country")],
    where=_airborne,
    parts=_country_parts,
    count_part="flights",
    finish=_finish_country,
)

ALTITUDE = IncrementalMetric(
    name=GOLD_ALTITUDE,
    keys=_band_keys,
    where=_airborne,
    parts=lambda: {"flights": _one()},
    count_part="flights",
    finish=lambda: {c: F.col(c) for c in ("altitude_band", "band_order", "flights")},
)

SNAPSHOT = IncrementalMetric(
    name=GOLD_SNAPSHOT,
    keys=lambda: [F.col("snapshot_ts")],
    where=lambda: F.lit(True),
    parts=lambda: {
        "total": _one(),
        "airborne": F.when(_airborne(), 1).otherwise(0).cast("bigint"),
        "grounded": F.when(F.col("on_ground") == F.lit(True), 1).otherwise(0).cast("bigint"),
    },
    count_part="total",
    finish=lambda: {c: F.col(c) for c in ("snapshot_ts", "total", "airborne", "grounded")},
)

INCREMENTAL = {m.name: m for m in (COUNTRY, ALTITUDE, SNAPSHOT)}
