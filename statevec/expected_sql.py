"""DuckDB SQL stating what each query returns, for checking the Spark jobs.

Each statement reads the input tables as views named ``landed_snapshots``,
``state_history`` and ``clean_observations``. The SQL lives in ``.sql``
files beside the code it describes; queries built on the clean rows of the
raw history reuse ``clean_rows.sql`` as a common table expression.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_FOLDERS = [_HERE / "operators", _HERE / "sources", _HERE / "plans"]


def load(name: str) -> str:
    """Text of ``<name>.sql`` from the library's folders."""
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(f"no SQL named {name!r}")


def _body(sql: str) -> str:
    """Statement text without its leading comment lines."""
    lines = [ln for ln in sql.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def over_clean_rows_of(metric: str, raw_filter: str | None = None) -> str:
    """``metric`` computed on the clean rows built from the raw history,
    optionally after keeping only raw rows matching ``raw_filter``."""
    clean = _body(load("clean_rows"))
    if raw_filter:
        clean = clean.replace("FROM state_history", f"FROM ({_body(load(raw_filter))})")
    return f"WITH clean_observations AS ({clean})\nSELECT * FROM ({_body(load(metric))})"


def layer_counts() -> str:
    clean = _body(load("clean_rows"))
    return f"""WITH clean AS ({clean}),
airborne AS (SELECT * FROM clean WHERE on_ground = false)
SELECT 'bronze' AS layer, count(*) AS row_count FROM state_history
UNION ALL SELECT 'silver', count(*) FROM clean
UNION ALL SELECT 'silver_airborne', count(*) FROM airborne
UNION ALL SELECT 'gold_country_traffic', count(*) FROM (SELECT DISTINCT origin_country FROM airborne)
UNION ALL SELECT 'gold_altitude_bands', count(*) FROM (
  SELECT DISTINCT CASE WHEN altitude_ft < 10000 THEN 1 WHEN altitude_ft < 20000 THEN 2
                       WHEN altitude_ft < 30000 THEN 3 ELSE 4 END FROM airborne)
UNION ALL SELECT 'gold_traffic_by_snapshot', count(*) FROM (SELECT DISTINCT snapshot_ts FROM clean)"""


def gold_build() -> str:
    return f"""SELECT 'gold_country_traffic' AS table_name, count(*) AS row_count
FROM ({_body(load("country_traffic"))})
UNION ALL SELECT 'gold_altitude_bands', count(*) FROM ({_body(load("altitude_distribution"))})
UNION ALL SELECT 'gold_traffic_by_snapshot', count(*) FROM ({_body(load("traffic_by_snapshot"))})"""


def snapshot_sizes() -> str:
    return f"""SELECT file_id, snapshot_time, vectors AS aircraft
FROM ({_body(load("envelope_validation"))}) WHERE status = 'ok'"""


def decode_states() -> str:
    return f"WITH file_status AS ({_body(load('envelope_validation'))})\n{_body(load('decode_states'))}"


def _decoded() -> str:
    """Rows decoded from every loadable landed file (no load instant)."""
    return (
        f"WITH file_status AS ({_body(load('envelope_validation'))})\n"
        f"SELECT * FROM ({_body(load('decode_states'))})"
    )


def _clean_rows_over(raw_sql: str) -> str:
    return _body(load("clean_rows")).replace("FROM state_history", f"FROM ({raw_sql})")


def _streamed_raw() -> str:
    # The load instant is open for streamed rows; a constant keeps the
    # survivor order on snapshot and values alone.
    return f"SELECT *, NULL::TIMESTAMPTZ AS ingested_at FROM ({_decoded()})"


def _run_raw() -> str:
    # Rows appended by a run carry its load instant, later than any earlier load.
    return (
        "SELECT * FROM state_history UNION ALL "
        f"SELECT *, TIMESTAMPTZ '2100-01-01 00:00:00+00' AS ingested_at FROM ({_decoded()})"
    )


def stream_metric(metric: str) -> str:
    """``metric`` over the clean rows a stream keeps from every landed file."""
    return (
        f"WITH clean_observations AS ({_clean_rows_over(_streamed_raw())})\n"
        f"SELECT * FROM ({_body(load(metric))})"
    )


def stream_quality_report() -> str:
    return f"""WITH file_status AS ({_body(load('envelope_validation'))}),
rows AS ({_decoded()})
SELECT count(*) AS total,
       count(*) FILTER (WHERE ok) AS valid,
       count(*) FILTER (WHERE NOT ok) AS rejected,
       (SELECT count(*) FROM file_status WHERE status <> 'ok') AS files_rejected
FROM (SELECT coalesce(icao24 IS NOT NULL AND latitude BETWEEN -90 AND 90 AND NOT isnan(latitude)
                      AND longitude BETWEEN -180 AND 180 AND NOT isnan(longitude), false) AS ok
      FROM rows)"""


def end_to_end_run() -> str:
    clean = _clean_rows_over(_run_raw())
    return f"""WITH file_status AS ({_body(load('envelope_validation'))}),
raw AS ({_run_raw()}),
clean_observations AS ({clean})
SELECT 'files_loaded' AS name, count(*) AS row_count FROM file_status WHERE status = 'ok'
UNION ALL SELECT 'files_rejected', count(*) FROM file_status WHERE status <> 'ok'
UNION ALL SELECT 'bronze', count(*) FROM raw
UNION ALL SELECT 'valid', count(*) FROM raw
  WHERE icao24 IS NOT NULL AND latitude BETWEEN -90 AND 90 AND NOT isnan(latitude)
    AND longitude BETWEEN -180 AND 180 AND NOT isnan(longitude)
UNION ALL SELECT 'rejected', count(*) FROM raw
  WHERE NOT coalesce(icao24 IS NOT NULL AND latitude BETWEEN -90 AND 90 AND NOT isnan(latitude)
    AND longitude BETWEEN -180 AND 180 AND NOT isnan(longitude), false)
UNION ALL SELECT 'silver', count(*) FROM clean_observations
UNION ALL SELECT 'gold_country_traffic', count(*) FROM ({_body(load("country_traffic"))})
UNION ALL SELECT 'gold_altitude_bands', count(*) FROM ({_body(load("altitude_distribution"))})
UNION ALL SELECT 'gold_traffic_by_snapshot', count(*) FROM ({_body(load("traffic_by_snapshot"))})"""


def rejected_files() -> str:
    """Landed files set aside, with the reason and snapshot time."""
    return f"""WITH file_status AS ({_body(load('envelope_validation'))})
SELECT s.file_id, s.file_path, l.landed_at, s.status AS reason, s.snapshot_time
FROM file_status s JOIN landed_snapshots l USING (file_id)
WHERE s.status <> 'ok'"""


def json_folder_stream() -> str:
    """Decoded rows, each naming its file."""
    return decode_states().replace("SELECT v ->> '$[0]'", "SELECT file_id, v ->> '$[0]'")


def clean_table_check() -> str:
    return f"WITH rebuilt AS ({_body(load('clean_rows'))})\nSELECT * FROM ({_body(load('clean_table_check'))})"


def silver_by_event_date() -> str:
    return (
        f"WITH merged AS ({_body(load('silver_incremental_merge'))}),\nbatch AS ({_body(load('clean_rows'))})\n"
        f"SELECT * FROM ({_body(load('silver_by_event_date'))})"
    )


def catch_up_ingest() -> str:
    return f"WITH decoded AS ({_decoded()})\nSELECT * FROM ({_body(load('catch_up_ingest'))})"


# Queries whose load instant is open: compare every other column.
OPEN_COLUMNS = {
    "catch_up_ingest": ("ingested_at",),
    "json_folder_stream": ("ingested_at",),
    "stream_rejected_files": ("ingested_at",),
    "bronze_ingest": ("ingested_at",),
    "bronze_stream_ingest": ("ingested_at",),
    "stream_silver_dedup": ("ingested_at",),
}


def statements() -> dict[str, str]:
    """Expected-result SQL by query name, for the queries whose result it states."""
    direct = [
        "country_preview",
        "country_traffic",
        "altitude_distribution",
        "altitude_distribution_unknown_band",
        "traffic_by_snapshot",
        "filter_airborne",
        "live_map_positions",
        "latest_observations",
        "last_known_positions",
        "bronze_summary",
        "quality_report",
        "rule_violation_counts",
        "filter_bbox",
        "bronze_load_audit",
        "reject_quarantine",
        "envelope_validation",
        "silver_incremental_merge",
        "bronze_compact_partitioned",
        "aircraft_flights",
    ]
    out = {name: load(name) for name in direct}
    out["silver_build"] = load("clean_rows")
    out["country_traffic_from_raw"] = over_clean_rows_of("country_traffic")
    out["altitude_distribution_from_raw"] = over_clean_rows_of("altitude_distribution")
    out["traffic_by_snapshot_from_raw"] = over_clean_rows_of("traffic_by_snapshot")
    out["snapshot_gaps"] = over_clean_rows_of("snapshot_gaps")
    out["boxed_country_traffic"] = over_clean_rows_of("country_traffic", raw_filter="filter_bbox")
    out["layer_counts"] = layer_counts()
    out["gold_build"] = gold_build()
    out["snapshot_sizes"] = snapshot_sizes()
    out["decode_states"] = decode_states()
    out["bronze_ingest"] = _decoded()
    out["bronze_stream_ingest"] = _decoded()
    out["stream_rejected_files"] = rejected_files()
    out["stream_silver_dedup"] = _clean_rows_over(_streamed_raw())
    out["stream_traffic_by_snapshot"] = stream_metric("traffic_by_snapshot")
    out["stream_country_traffic"] = stream_metric("country_traffic")
    out["stream_altitude_distribution"] = stream_metric("altitude_distribution")
    out["stream_live_positions"] = stream_metric("live_map_positions")
    out["stream_quality_report"] = stream_quality_report()
    out["end_to_end_run"] = end_to_end_run()
    out["json_folder_stream"] = json_folder_stream()
    out["clean_table_check"] = clean_table_check()
    out["silver_by_event_date"] = silver_by_event_date()
    out["catch_up_ingest"] = catch_up_ingest()
    return out
