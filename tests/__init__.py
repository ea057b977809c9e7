"""Tests for the tillhouse package."""

import pytest

pytest.register_assert_rewrite("tests.support")
