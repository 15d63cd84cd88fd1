"""Table families: per-category tables exposed as a single logical table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carveout.errors import PlanError
from carveout.functions.columns import column
from carveout.functions.frames import union_all
from carveout.sources.snapshot import Source, load_tables


def read_family(
    spark: SparkSession,
    source: Source,
    pattern: str,
    categories: Sequence[str],
    category_col: str = "category",
) -> DataFrame:
    """Union the tables named by ``pattern`` for each ``{category}``, adding ``category_col``.

    IDs are unique only within each table, so a key of the family must include ``category_col``.
    Columns missing from a table are filled with nulls. Filtering on ``category_col`` prunes entire
    tables.
    """
    names = {category: pattern.format(category=category) for category in categories}
    tables = load_tables(spark, source, names.values())
    if conflicts := [name for name, df in tables.items() if category_col in df.columns]:
        raise PlanError(
            f"column {category_col} already exists in {', '.join(conflicts)}"
        )
    category_dfs = (
        tables[name].select(F.lit(c).alias(category_col), "*")
        for c, name in names.items()
    )
    return union_all(category_dfs, fill=True)


def split_family(
    df: DataFrame,
    pattern: str,
    categories: Sequence[str],
    category_col: str = "category",
) -> dict[str, DataFrame]:
    """Invert ``read_family``: return one table per listed category, dropping ``category_col``."""
    return {
        pattern.format(category=category): df.filter(
            column(category_col) == category
        ).drop(category_col)
        for category in categories
    }
