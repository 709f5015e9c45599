"""Readers for the stored tables and the row forms of the message log."""

from runnel.sources.tables import (
    distinct_emissions,
    read_table,
    topic_messages,
)

__all__ = ["distinct_emissions", "read_table", "topic_messages"]
