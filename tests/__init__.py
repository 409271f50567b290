"""Tests of the telemetry jobs."""
