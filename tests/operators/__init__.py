"""Tests that compare the general-purpose operators with brute-force reference implementations."""
