"""Test suite for apothecast."""

import pytest

pytest.register_assert_rewrite("tests.helpers")
