"""Structured Streaming ingestion: topic to bronze and Silver tables."""

from linkpulse.streaming.ingest import (
    Sink,
    readings_stream,
    run_to_end,
    silver_frame,
    start_bronze,
    start_ingest,
    start_json_files,
    start_silver,
    use_rocksdb_state,
)

__all__ = [
    "Sink",
    "readings_stream",
    "run_to_end",
    "silver_frame",
    "start_bronze",
    "start_ingest",
    "start_json_files",
    "start_silver",
    "use_rocksdb_state",
]
