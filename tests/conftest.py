"""Fixtures shared by all tests."""

from tests.support.fixtures import fleet, hot_groups, messy, out, sample, spark

__all__ = ["fleet", "hot_groups", "messy", "out", "sample", "spark"]
