"""Readers for the feed's tables and writers for keyed view tables."""

from pagecast.sources.tables import (
    LOG_POSITION,
    TABLE_NAMES,
    log_order,
    log_records,
    read_table,
    scratch_root,
)
from pagecast.sources.keyed import (
    compact_batches,
    compact_table,
    read_by_date,
    read_latest,
    read_partitioned_range,
    replace_hours,
    write_batch,
    write_batches,
    write_by_date,
    write_keyed,
)

__all__ = [
    "LOG_POSITION",
    "TABLE_NAMES",
    "log_order",
    "log_records",
    "read_table",
    "scratch_root",
    "compact_batches",
    "compact_table",
    "read_by_date",
    "read_latest",
    "read_partitioned_range",
    "replace_hours",
    "write_batch",
    "write_batches",
    "write_by_date",
    "write_keyed",
]
