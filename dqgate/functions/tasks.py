"""Making this package's code available to Python tasks on executors."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value() -> None:
    """Send this package's functions with Python tasks by value, so executors need not have it installed."""
    cloudpickle.register_pickle_by_value(sys.modules["dqgate"])
