"""Missing-value predicates chosen by column type.

A value is missing when it is NULL or, in a floating-point column, NaN. Text such as ``NA`` or
an empty string is a value. ``isnan`` is applied to float and double columns only, since it is
not defined for text or timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def is_floating(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def is_missing(column: str, dtype: DataType) -> Column:
    col = F.col(column)
    if is_floating(dtype):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def is_valid_number(column: Column | str) -> Column:
    """True for a floating value that is neither NULL nor NaN."""
    col = F.col(column) if isinstance(column, str) else column
    return col.isNotNull() & ~F.isnan(col)


def valid_or_null(column: Column | str) -> Column:
    """The value where it is a valid number, NULL otherwise; aggregates then skip it."""
    col = F.col(column) if isinstance(column, str) else column
    return F.when(is_valid_number(col), col)


def missing_counts(df: DataFrame) -> list[Column]:
    """One ``count_if`` per column, for a single aggregation pass over ``df``."""
    return [
        F.count_if(is_missing(field.name, field.dataType)).alias(field.name)
        for field in df.schema.fields
    ]
