"""Tests of the text jobs."""
