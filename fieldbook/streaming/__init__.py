"""Incremental ingestion of report lines with Structured Streaming."""

from fieldbook.streaming.reports import (
    latest_files_from,
    merged_records,
    read_report_stream,
    run_latest_files,
    run_state_counts,
    run_upsert_merge,
    state_counts_from,
)

__all__ = [
    "latest_files_from",
    "merged_records",
    "read_report_stream",
    "run_latest_files",
    "run_state_counts",
    "run_upsert_merge",
    "state_counts_from",
]
