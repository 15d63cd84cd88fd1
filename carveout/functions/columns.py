"""Column expression helpers with explicit name quoting, casting and null handling."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, MapType, StructType

Predicate = Column | str

NESTED_TYPES = (ArrayType, MapType, StructType)

# Preserve microsecond timestamp precision and fail on malformed JSON.
STRICT_JSON_OPTIONS = {
    "mode": "FAILFAST",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def column(name: str) -> Column:
    """Return the top-level column with this exact name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def as_condition(predicate: Predicate) -> Column:
    """Convert a predicate, given as a Column or a Spark SQL string, to a Column."""
    return F.expr(predicate) if isinstance(predicate, str) else predicate


def holds(predicate: Predicate) -> Column:
    """Apply SQL ``IS TRUE``, which is false when the predicate is false or null."""
    return as_condition(predicate).eqNullSafe(True)


def is_false(predicate: Predicate) -> Column:
    """Apply SQL ``IS FALSE``, which is false when the predicate is true or null."""
    return as_condition(predicate).eqNullSafe(False)


def is_integral(df: DataFrame, name: str) -> bool:
    """Return whether the column has an integer type of any width."""
    return isinstance(df.schema[name].dataType, IntegralType)


def cast_to_column_type(df: DataFrame, name: str, value: Any) -> Column:
    """Cast a literal or expression to the data type of the column it will replace."""
    return F.lit(value).cast(df.schema[name].dataType)


def sum_where(predicate: Predicate, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching the predicate, returning 0 if none match."""
    value = F.col(value) if isinstance(value, str) else value
    return F.zeroifnull(F.sum(F.when(as_condition(predicate), value)))


def truncate_to_month(timestamp: Column | str) -> Column:
    """Truncate to the first day of the calendar month, without time zone conversion."""
    timestamp = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return F.trunc(timestamp.cast("date"), "month")


def count_for_table(counts: Mapping[str, int]) -> Column:
    """Look up each report row's ``table_name`` in ``counts``."""
    count_array = F.lit(list(counts.values())).cast("array<bigint>")
    return F.map_from_arrays(F.lit(list(counts)), count_array)[F.col("table_name")]


def shift_left_by_column(value: Column, num_bits: Column) -> Column:
    """Left-shift a 64-bit value by a per-row number of bits."""
    return F.call_function("shiftleft", value.cast("bigint"), num_bits.cast("int"))
