"""Multiset comparison of tables that have no key and may contain valid duplicates.

Rows are compared on all columns with null-safe equality. Duplicates are counted before any shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carveout.functions.columns import column

_DELIVERED = "__delivered"
_COPIES = "__copies"


def compare_delivery(expected_df: DataFrame, delivered_df: DataFrame) -> DataFrame:
    """Return each distinct row whose ``expected_copies`` and ``delivered_copies`` differ.

    The ``problem`` column is ``leaked`` if the row was not expected, ``missing`` if it was not
    delivered, and ``miscounted`` otherwise. The result is empty for a correct delivery.
    """
    combined_df = expected_df.withColumn(_DELIVERED, F.lit(False)).unionByName(
        delivered_df.withColumn(_DELIVERED, F.lit(True))
    )
    problem = (
        F.when(F.col("expected_copies") == 0, "leaked")
        .when(F.col("delivered_copies") == 0, "missing")
        .otherwise("miscounted")
    )
    return (
        combined_df.groupBy(*map(column, expected_df.columns))
        .agg(
            F.count_if(~F.col(_DELIVERED)).alias("expected_copies"),
            F.count_if(_DELIVERED).alias("delivered_copies"),
        )
        .filter(F.col("expected_copies") != F.col("delivered_copies"))
        .withColumn("problem", problem)
    )


def merge_tenant_rows(deliveries_df: DataFrame, tenant: str = "tenant") -> DataFrame:
    """Merge tenant outputs into distinct rows with ``copies`` and a tenant count, ``holders``.

    A tenant that receives a row receives all its duplicates, so the maximum count per tenant equals
    the count in the source.
    """
    value_cols = [column(name) for name in deliveries_df.columns if name != tenant]
    return (
        deliveries_df.groupBy(*value_cols, column(tenant))
        .agg(F.count("*").alias(_COPIES))
        .groupBy(*value_cols)
        .agg(F.max(_COPIES).alias("copies"), F.count("*").alias("holders"))
    )
