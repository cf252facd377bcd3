"""Column expressions shared by every layer: unit conversions, bands,
validation rules and the survivor order used by deduplication."""

from statevec.functions.columns import (
    altitude_band,
    epoch_to_timestamp,
    exact_mean,
    meters_to_feet,
    mps_to_kmh,
    normalize_callsign,
    snapshot_date,
)
from statevec.functions.rules import (
    RULES,
    is_valid,
    reject_reason,
    rule_flags,
)

__all__ = [
    "altitude_band",
    "epoch_to_timestamp",
    "exact_mean",
    "meters_to_feet",
    "mps_to_kmh",
    "normalize_callsign",
    "snapshot_date",
    "RULES",
    "is_valid",
    "reject_reason",
    "rule_flags",
]
