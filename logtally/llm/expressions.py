"""Helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once per row.

    Inside a lambda the optimizer may otherwise repeat it for every element.
    """
    return F.transform(F.array(value), use)[0]
