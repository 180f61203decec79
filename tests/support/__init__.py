"""Test helpers: small datasets, assertions and brute-force reference implementations."""

import pytest

pytest.register_assert_rewrite("tests.support.checks")
