"""Helpers for building column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Create a nested literal from one JSON string, since `lit` would send it to the JVM element by element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    An expression inside a higher-order array function is otherwise re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]
