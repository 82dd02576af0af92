"""Data sources and sinks: inputs, stored tables and export files."""
