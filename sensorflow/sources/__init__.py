"""Readers and writers: CSV export, telemetry topic, batch files, stored results, model store."""
