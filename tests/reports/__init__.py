"""Tests for behaviour that SQL comparisons cannot verify: row order, parameters, estimates and models."""
