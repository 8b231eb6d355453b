"""Sinks: warehouse table (Parquet or JDBC), archive, result history, CSV export.
Every sink writes one partition per run with dynamic overwrite, so a replay
replaces only its own run's output."""
