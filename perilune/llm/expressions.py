"""Small helpers for building column expressions."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, col, transform


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once even if `func` references it inside a loop."""
    return transform(array(value), func)[0]
