"""Shared test utilities: synthetic tables, brute-force reference implementations and row comparison."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
