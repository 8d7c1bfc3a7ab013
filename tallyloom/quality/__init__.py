"""Data-quality checks. Each returns its results as rows instead of raising on invalid data."""

PASS, WARNING, FAIL = "PASS", "WARNING", "FAIL"
