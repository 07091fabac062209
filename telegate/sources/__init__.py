"""Readers for stored tables and message streams."""

from telegate.sources.tables import (
    CLEAN_SCHEMA,
    DEAD_LETTER_SCHEMA,
    ENVELOPE_SCHEMA,
    MESSAGE_SCHEMA,
    read_clean,
    read_dead_letters,
    read_messages,
    read_table,
    table_location,
)

__all__ = [
    "CLEAN_SCHEMA",
    "DEAD_LETTER_SCHEMA",
    "ENVELOPE_SCHEMA",
    "MESSAGE_SCHEMA",
    "read_clean",
    "read_dead_letters",
    "read_messages",
    "read_table",
    "table_location",
]
