"""Tests for sources, sinks and stored tables."""
