"""Table schemas, scans and sinks."""

from fieldbook.sources.tables import (
    BOUNDARY_VERTICES_SCHEMA,
    REPORT_LINES_SCHEMA,
    SCHOOL_REPORTS_SCHEMA,
    TRAILS_SCHEMA,
    boundary_scan,
    csv_scan,
    read_table,
    snapshot_read,
    snapshot_write,
    spread,
    table_path,
)

__all__ = [
    "BOUNDARY_VERTICES_SCHEMA",
    "REPORT_LINES_SCHEMA",
    "SCHOOL_REPORTS_SCHEMA",
    "TRAILS_SCHEMA",
    "boundary_scan",
    "csv_scan",
    "read_table",
    "snapshot_read",
    "snapshot_write",
    "spread",
    "table_path",
]
