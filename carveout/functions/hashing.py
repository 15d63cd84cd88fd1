"""Deterministic, value-based hashes that are unaffected by retries or row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carveout.functions.columns import STRICT_JSON_OPTIONS, NESTED_TYPES, column

_MANTISSA_BITS = 53


def unit_hash(value: Column, seed: int = 0) -> Column:
    """Hash a value deterministically to a uniformly distributed number in [0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), value), 64 - _MANTISSA_BITS)
    return bits / float(1 << _MANTISSA_BITS)


def row_hash(schema: StructType) -> Column:
    """Compute a 64-bit hash over the schema's columns.

    Spark's hash skips nulls and does not support maps, so each value is paired with a null flag
    and nested values are serialized to JSON before hashing.
    """
    hash_inputs = []
    for field in schema:
        value = column(field.name)
        is_nested = isinstance(field.dataType, NESTED_TYPES)
        hash_inputs += [
            value.isNull(),
            F.to_json(value, STRICT_JSON_OPTIONS) if is_nested else value,
        ]
    return F.xxhash64(*hash_inputs)
