"""Schemas and readers for the tables and streams the jobs consume."""

from streamtally.sources.schemas import (
    LOG_SCHEMA,
    LEDGER_SCHEMA,
    CELLS_SCHEMA,
    OUTGOING_SCHEMA,
    SUBSCRIPTIONS_SCHEMA,
)
from streamtally.sources.tables import (
    table_path,
    read_log,
    read_ledger,
    read_cells,
    read_outgoing,
    read_subscriptions,
    read_log_stream,
)
from streamtally.sources.kafka import (
    kafka_read_options,
    kafka_write_options,
    starting_offsets_json,
    assign_json,
)

__all__ = [
    "LOG_SCHEMA",
    "LEDGER_SCHEMA",
    "CELLS_SCHEMA",
    "OUTGOING_SCHEMA",
    "SUBSCRIPTIONS_SCHEMA",
    "table_path",
    "read_log",
    "read_ledger",
    "read_cells",
    "read_outgoing",
    "read_subscriptions",
    "read_log_stream",
    "kafka_read_options",
    "kafka_write_options",
    "starting_offsets_json",
    "assign_json",
]
