"""Tests for the load jobs: their stored output and their behaviour when rerun or interrupted."""
