"""Sources and sinks: lake tables, the topic, object listings, serving tables."""

from linkpulse.sources.listing import list_files
from linkpulse.sources.serving import FolderTarget, JdbcTarget, publish, read_serving
from linkpulse.sources.tables import Lake, read_table, write_snapshot
from linkpulse.sources.topic import (
    decode_lines,
    decode_records,
    read_json_lines_stream,
    read_topic_batch,
    read_topic_stream,
)

__all__ = [
    "list_files",
    "FolderTarget",
    "JdbcTarget",
    "publish",
    "read_serving",
    "Lake",
    "read_table",
    "write_snapshot",
    "decode_lines",
    "decode_records",
    "read_json_lines_stream",
    "read_topic_batch",
    "read_topic_stream",
]
