"""Readers and writers: declared schemas for every input, CSV and table sinks."""

from wayfare.sources.tables import (
    COMPANION_EDGE_SCHEMA,
    PASSENGER_SCHEMA,
    STATION_SCHEMA,
    TICKET_SCHEMA,
    read_companion_edges,
    read_passenger_roster,
    read_stations,
    read_table,
    read_tickets,
)

__all__ = [
    "COMPANION_EDGE_SCHEMA",
    "PASSENGER_SCHEMA",
    "STATION_SCHEMA",
    "TICKET_SCHEMA",
    "read_companion_edges",
    "read_passenger_roster",
    "read_stations",
    "read_table",
    "read_tickets",
]
