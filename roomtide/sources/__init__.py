"""Data sources and sinks: tables, sensor files, CSV exports and topics."""
