"""Checking a stored clean table against one rebuilt from raw history."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from statevec.operators.clean import build_silver
from statevec.schemas import SILVER_COLUMNS, SILVER_KEY

MISSING, EXTRA, CHANGED = "missing", "extra", "changed"


def table_differences(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """One row per contact on which two clean tables disagree.

    ``difference`` is missing (only expected), extra (only stored) or changed;
    ``changed_columns`` names the differing columns of a changed row, in table
    order. Contacts match by (icao24, event_time), a null event_time being one
    value. Null equals null, NaN equals NaN and 0.0 equals -0.0. Tables that
    agree give no rows. One full outer join, on the key.
    """
    values = [c for c in SILVER_COLUMNS if c not in SILVER_KEY]
    side = lambda df, name: df.select(*SILVER_KEY, F.struct(F.lit(True).alias("here"), *values).alias(name)).alias(name)
    match = F.col("s.icao24").eqNullSafe(F.col("e.icao24")) & F.col("s.event_time").eqNullSafe(F.col("e.event_time"))
    both = side(stored, "s").join(side(expected, "e"), match, "full_outer")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"s.s.{c}").eqNullSafe(F.col(f"e.e.{c}")), F.lit(c)) for c in values]))
    only_expected, only_stored = F.col("s.s").isNull(), F.col("e.e").isNull()
    difference = F.when(only_expected, MISSING).when(only_stored, EXTRA).when(F.size(differing) > 0, CHANGED)
    return both.select(
        # the present side's key: a null event_time must not be taken from the other
        *[F.when(only_expected, F.col(f"e.{k}")).otherwise(F.col(f"s.{k}")).alias(k) for k in SILVER_KEY],
        difference.alias("difference"),
        F.when(difference == CHANGED, differing).alias("changed_columns"),
    ).where(F.col("difference").isNotNull())


def clean_table_check(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """Where the stored clean table differs from a rebuild of ``raw``."""
    return table_differences(stored, build_silver(raw))
