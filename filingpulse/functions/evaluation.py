"""Prevent repeated evaluation of expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Force a selected column, such as a parsed document, to be evaluated once per row.

    When the optimizer pushes a filter below a projection, it inlines the projected expression at
    every reference in the filter. Wrapping it in a generator blocks this predicate pushdown.
    """
    return F.explode(F.array(value))
