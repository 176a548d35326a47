"""Table writers: partitioned Parquet tables, idempotent batch partitions and merges."""

from streamtally.sinks.tables import (
    append_rows,
    merge_by_key,
    overwrite_partitions,
    write_partitioned,
    write_text_lines,
)

__all__ = ["append_rows", "merge_by_key", "overwrite_partitions", "write_partitioned", "write_text_lines"]
