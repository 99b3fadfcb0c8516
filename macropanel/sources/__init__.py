"""Data sources and sinks: input tables, landed JSON pages, CSV files and the warehouse."""
