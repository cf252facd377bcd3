"""Bringing the raw table up to date from all landed files, without repeats."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from statevec.plans.bronze import RAW_TABLE, REJECTED_FILES_TABLE, load_instant, rejected_file_rows
from statevec.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, DECODED_SCHEMA
from statevec.sources.snapshots import explode_vectors, parse_envelopes, stamp_ingestion
from statevec.sources.tables import TableStore, new_run_id

LOG = logging.getLogger(__name__)

STATE_COLUMNS = DECODED_SCHEMA.fieldNames()
_PRINT = "_fingerprint"


def _same_state(left: DataFrame, right: DataFrame) -> Column:
    return reduce(Column.__and__, [left[c].eqNullSafe(right[c]) for c in STATE_COLUMNS])


def unknown_states(states: DataFrame, raw: DataFrame) -> DataFrame:
    """The distinct states that ``raw`` doesn't hold.

    Two rows hold the same state when all values and the snapshot time are
    equal, null to null; load instants don't count. The raw history takes part
    by a fingerprint of each row. Only where fingerprints meet are whole rows
    compared, so a chance hit never loses a state.
    """
    print_ = F.xxhash64(*STATE_COLUMNS).alias(_PRINT)
    new = states.select(*STATE_COLUMNS).distinct().select("*", print_)
    known = raw.select(print_)
    met = new.join(known, _PRINT, "left_semi")
    held = raw.select(*STATE_COLUMNS, print_).join(met.select(_PRINT).distinct(), _PRINT, "left_semi").distinct()
    differ = met.join(held, (met[_PRINT] == held[_PRINT]) & _same_state(met, held), "left_anti")
    return new.join(known, _PRINT, "left_anti").unionByName(differ).drop(_PRINT)


def catch_up(
    store: TableStore,
    landed: DataFrame,
    ingested_at: datetime | None = None,
    raw_table: str = RAW_TABLE,
    rejects_table: str = REJECTED_FILES_TABLE,
) -> DataFrame:
    """Append the states of all loadable files that the raw table lacks, each
    once, and record rejected files not recorded yet. Returns the new rows.

    ``landed`` may hold any files, loaded before or not, and files delivered
    twice. Running again appends nothing, and a run after one that failed
    half-way adds what is missing. Rows already in the table stay as they are.
    """
    instant = ingested_at or load_instant()
    run = f"catch_up/{new_run_id()}"
    envelopes = parse_envelopes(landed)
    store.create_if_absent(raw_table, BRONZE_SCHEMA)
    new = unknown_states(explode_vectors(envelopes), store.read(raw_table))
    new = store.stage(stamp_ingestion(new, F.lit(instant)).select(*BRONZE_COLUMNS), f"{run}/rows")
    store.append(new, raw_table)

    rejected = rejected_file_rows(envelopes, instant)
    store.create_if_absent(rejects_table, rejected.schema)
    recorded = store.read(rejects_table).select("file_id", "reason")
    store.append(store.stage(rejected.join(recorded, ["file_id", "reason"], "left_anti"), f"{run}/rejected"), rejects_table)
    LOG.info("caught up %s as of %s", store.qualified(raw_table), instant)
    return new
