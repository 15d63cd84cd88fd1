"""Create a small, referentially consistent sample of the source for testing a migration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carveout.functions.columns import column
from carveout.functions.frames import union_all
from carveout.functions.hashing import unit_hash
from carveout.operators.carver import Carver
from carveout.operators.joins import lookup_join
from carveout.operators.ownership import OWNER, split_by_route
from carveout.operators.packing import KeySet
from carveout.sources.database import Database, Version
from carveout.sources.scratch import materialize

_IS_OWNER_MIN_KEY = "__first_of_owner"


def create_sample_database(
    carver: Carver,
    root: str,
    target: str,
    fraction: float = 0.1,
    key: str = "id",
    seed: int = 0,
) -> Version:
    """Write a sample of about ``fraction`` of each owner's ``root`` rows, with their child rows.

    Rows that inherit their owner from ``root`` are included only if their parent is sampled. All
    other rows in the plan are copied in full.
    """
    sampler = _StratifiedKeySampler(carver.claims(root), key, fraction, seed)
    with Database(carver.spark, target).create() as draft:
        draft.write(root, sampler.select(carver.tables[root], key))
        sampled_keys = KeySet(draft.table(root).select(column(key)))

        def filter_by_sampled_parents(table: str) -> DataFrame:
            route_dfs = []
            for path, df in split_by_route(
                carver.tables[table], carver.plan.rule(table).routes
            ):
                if path and (path[0].table, path[0].key) == (root, key):
                    foreign_key = path[0].column
                    df = sampled_keys.select(
                        sampler.select(df, foreign_key), foreign_key, inside=True
                    )
                route_dfs.append(df)
            return union_all(route_dfs)

        draft.write_all(
            {
                table: filter_by_sampled_parents(table)
                for table in carver.outputs
                if table != root
            }
        )
        return draft.publish(sampled=root, fraction=fraction, seed=seed)


class _StratifiedKeySampler:
    """Sample keys that hash below ``fraction``, plus each owner's lowest-hashing key.

    The extra key ensures that every owner is represented. Sampling depends only on the key, so it
    is unaffected by row order or retries, and child tables can be pre-filtered before they are
    joined to their parents.
    """

    def __init__(self, ownership_df: DataFrame, key: str, fraction: float, seed: int):
        self._key_type = ownership_df.schema[key].dataType
        self._fraction, self._seed = fraction, seed
        min_keys_df = ownership_df.groupBy(OWNER).agg(
            F.min_by(column(key), self._hash(key)).alias("key")
        )
        self._firsts = materialize(
            min_keys_df.select("key", F.lit(True).alias(_IS_OWNER_MIN_KEY)), "firsts"
        )

    def select(self, df: DataFrame, key_col: str) -> DataFrame:
        is_sampled = (self._hash(key_col) < self._fraction) | F.col(_IS_OWNER_MIN_KEY)
        return (
            lookup_join(df, self._firsts, {key_col: "key"})
            .filter(is_sampled)
            .drop(_IS_OWNER_MIN_KEY)
        )

    def _hash(self, key_col: str) -> Column:
        return unit_hash(column(key_col).try_cast(self._key_type), self._seed)
