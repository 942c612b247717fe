"""Synthetic test data and single-machine reference implementations of the jobs."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
