"""Data sources and sinks: input tables, stored objects, stored tables and the catalog."""
