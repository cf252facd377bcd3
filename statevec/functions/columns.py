"""Scalar and aggregate column expressions.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Feet per metre and km/h per m/s used by the clean table.
FEET_PER_METRE = 3.28084
KMH_PER_MPS = 3.6

# Altitude bands of the metric table: (upper edge in feet, label, order).
# A value equal to an edge belongs to the higher band; anything at or above
# the last edge, and by default any null or NaN altitude, is the top band.
ALTITUDE_BANDS = [
    (10000, "0-10k ft", 1),
    (20000, "10-20k ft", 2),
    (30000, "20-30k ft", 3),
]
TOP_BAND = ("30k+ ft", 4)
UNKNOWN_BAND = ("unknown", 5)

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_callsign(c: Column | str) -> Column:
    """Trim U+0020 spaces from both ends; an empty result becomes null.

    Only the plain space is trimmed: tabs and other white space stay.
    """
    trimmed = F.trim(_col(c), F.lit(" "))
    return F.nullif(trimmed, F.lit(""))


def epoch_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds to a timestamp (an instant, independent of time zone)."""
    return _col(c).cast("timestamp")


def meters_to_feet(c: Column | str) -> Column:
    """Metres to whole feet, rounded half away from zero."""
    return F.round(_col(c) * F.lit(FEET_PER_METRE), 0)


def mps_to_kmh(c: Column | str) -> Column:
    """m/s to km/h in tenths, rounded half away from zero."""
    return F.round(_col(c) * F.lit(KMH_PER_MPS), 1)


def snapshot_date(epoch_seconds: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds value, whatever the session zone."""
    days = F.floor(_col(epoch_seconds) / F.lit(SECONDS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def altitude_band(c: Column | str, null_band: str = "top") -> Column:
    """Band of an altitude in feet as ``struct(label, ordinal)``.

    ``null_band="top"`` puts null and NaN altitudes in the top band, as the
    metric table does (they fail every comparison); ``null_band="unknown"``
    counts them apart as ``unknown``, ordinal 5.
    """
    if null_band not in ("top", "unknown"):
        raise ValueError(f"null_band must be 'top' or 'unknown', not {null_band!r}")
    x = _col(c)
    expr = None
    for edge, label, order in ALTITUDE_BANDS:
        band = F.struct(F.lit(label).alias("label"), F.lit(order).alias("ordinal"))
        cond = x < F.lit(edge)
        expr = F.when(cond, band) if expr is None else expr.when(cond, band)
    if null_band == "unknown":
        label, order = UNKNOWN_BAND
        unknown = F.struct(F.lit(label).alias("label"), F.lit(order).alias("ordinal"))
        expr = expr.when(x.isNull() | F.isnan(x), unknown)
    label, order = TOP_BAND
    return expr.otherwise(
        F.struct(F.lit(label).alias("label"), F.lit(order).alias("ordinal"))
    )


def mean_parts(c: Column | str, scale: int) -> dict[str, Column]:
    """Per-row contributions to an exact mean, each summed over a group.

    ``units`` is the value in ``decimal(38, 0)`` units six places finer than
    ``scale`` (finite values only), ``n`` counts finite values, and ``nan``,
    ``pinf`` and ``ninf`` count the special values. All five are additive, so
    a group's parts can be combined with another's, or retracted.
    """
    x = _col(c)
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    units = F.round(x * F.lit(10 ** (scale + _GUARD_DIGITS)), 0).cast("decimal(38,0)")
    zero = F.lit(0).cast("decimal(38,0)")
    return {
        "units": F.when(finite, units).otherwise(zero),
        "n": F.when(finite, 1).otherwise(0).cast("bigint"),
        "nan": F.when(F.isnan(x), 1).otherwise(0).cast("bigint"),
        "pinf": F.when(x == F.lit(float("inf")), 1).otherwise(0).cast("bigint"),
        "ninf": F.when(x == F.lit(float("-inf")), 1).otherwise(0).cast("bigint"),
    }


def finish_mean(parts: dict[str, Column], scale: int) -> Column:
    """The mean from summed parts (see :func:`mean_parts`), rounded half away
    from zero to ``scale`` places.

    The sum is exact however many rows a group holds (a double sum drifts),
    and the single rounding uses integer division (a double mean can land
    just below a .5 boundary and round the wrong way). Null when no value is
    present; NaN when any value is NaN or both infinities occur; otherwise
    one infinity gives that infinity.
    """
    total, n = parts["units"], parts["n"]
    divisor = n * F.lit(10**_GUARD_DIGITS)
    # round_half_away(total / divisor) == sign(total) * ((2|total| + divisor) div 2 divisor)
    rounded = F.signum(total) * F.call_function("div", F.abs(total) * 2 + divisor, divisor * 2)
    mean = rounded / F.lit(float(10**scale))
    nan_seen = parts["nan"] > 0
    pos_inf, neg_inf = parts["pinf"] > 0, parts["ninf"] > 0
    return (
        F.when(nan_seen | (pos_inf & neg_inf), F.lit(float("nan")))
        .when(pos_inf, F.lit(float("inf")))
        .when(neg_inf, F.lit(float("-inf")))
        .when(n == 0, F.lit(None).cast("double"))
        .otherwise(mean.cast("double"))
    )


def exact_mean(c: Column | str, scale: int) -> Column:
    """Aggregate: mean of the non-null values of ``c``, computed exactly and
    rounded half away from zero to ``scale`` decimal places."""
    summed = {k: F.sum(v) for k, v in mean_parts(c, scale).items()}
    return finish_mean(summed, scale)


# Extra decimal places carried by exact_mean below the output scale.
_GUARD_DIGITS = 6
