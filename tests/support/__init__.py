"""Helpers that build inputs and compare results."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
