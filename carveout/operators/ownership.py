"""Resolve row ownership by following ownership paths through the unpruned source tables.

A path is resolved starting from its smallest table: ownership propagates from the tenant table to
departments, then to orders, and only then to the large child table, which needs a single join. A
parent table that is too large to broadcast is packed into a bitmap index once, and that index is
reused across all of its child tables and all micro-batches.

Duplicate parent keys never duplicate child rows. If rows with the same key have different owners,
their children are assigned to ``SEVERAL`` and are therefore foreign to every tenant.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator, Sequence
from dataclasses import replace
from threading import Lock
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carveout.functions.columns import column, holds, is_integral
from carveout.functions.frames import Tables, create_local_df, union_all
from carveout.operators.joins import Sample, fits_broadcast, lookup_join
from carveout.operators.packing import KeySet, PackedIndex, coalesce_if_small
from carveout.operators.tenants import get_foreign_tenants
from carveout.plans.model import Directory, Hop, Path, Route

KEY = "__key"
OWNER = "__owner"
CONTESTED = "__contested"
ROWS = "__rows"

# Sentinel owner names. Database text cannot contain NUL, so they never collide with a tenant name.
SEVERAL = "\0several"
EVERYONE = "\0everyone"

# Above this tenant count, owners are joined by name instead of being encoded in a bitmap index.
MAX_PACKED_OWNERS = 4000

_CODE = "__code"
_LINK = "__route_link"

Result = TypeVar("Result")

# (path, condition) pairs. The condition selects the rows that follow the path; None means all rows.
JoinSteps = list[tuple[Path, Column | None]]


class OwnerIndex:
    """Key-to-owner lookup, backed by a DataFrame for small inputs or a bitmap index for large ones.

    Args:
        key_owner_df: ``KEY`` and ``OWNER`` pairs. Duplicates are allowed.
        tenants: Returns all possible owner names, or None if there are too many to encode.
    """

    def __init__(
        self, key_owner_df: DataFrame, tenants: Callable[[], list[str] | None]
    ):
        self._owners = _resolve_owner_per_key(key_owner_df)
        self._index = None
        if (
            is_integral(key_owner_df, KEY)
            and not fits_broadcast(key_owner_df)
            and tenants() is not None
        ):
            owner_by_code = dict(enumerate([SEVERAL, EVERYONE, *tenants()], start=1))
            encoded_df = key_owner_df.join(
                _build_owner_code_lookup(key_owner_df, owner_by_code), OWNER
            )
            self._index = PackedIndex(
                encoded_df, KEY, F.col(_CODE), largest=len(owner_by_code)
            )
            self._names = _build_owner_code_lookup(
                key_owner_df, {**owner_by_code, self._index.mixed: SEVERAL}
            )

    @property
    def is_small(self) -> bool:
        """Whether the index can be broadcast, so that lookups need no shuffle."""
        return fits_broadcast(self._index.blocks if self._index else self._owners)

    def attach(
        self, rows: DataFrame, link: str, name: str, sample: Sample = True
    ) -> DataFrame:
        """Add column ``name`` with the owner of the join key ``link``, or null if unmatched."""
        if self._index and is_integral(rows, link):
            encoded_df = self._index.attach(rows, link, _CODE, sample)
            return encoded_df.join(
                self._names.withColumnRenamed(OWNER, name), _CODE, "left"
            ).drop(_CODE)
        return lookup_join(
            rows,
            self._owners.withColumnRenamed(OWNER, name),
            {link: KEY},
            sample=sample,
        )


class Ownership:
    """Resolves row ownership within a single snapshot.

    The tables must be unpruned. If a parent were already pruned, its foreign children would appear
    to have no owner and would be kept. For the ``sample`` arguments, see ``lookup_join``.
    """

    def __init__(self, tables: Tables, directory: Directory):
        self.tables = tables
        self.directory = directory
        self._results: dict[Hashable, object] = {}
        self._locks: dict[Hashable, Lock] = defaultdict(Lock)
        self._guard = Lock()

    def foreign_keys(self, path: Path, tenant: str) -> DataFrame:
        """Return the distinct first-hop join keys (``KEY``) that resolve to another tenant."""
        return self._once(self._find_foreign_keys, _normalize_path(path), tenant)

    def owners(self, path: Path) -> DataFrame:
        """Return each distinct first-hop join key (``KEY``) that has an owner, with its ``OWNER``."""
        return _resolve_owner_per_key(
            self._once(self._find_owners, _normalize_path(path))
        )

    def foreign_key_set(self, path: Path, tenant: str) -> KeySet:
        """Return ``foreign_keys`` as a memoized ``KeySet`` that can be reused across tables."""
        return self._once(self._prepare_foreign_keys, _normalize_path(path), tenant)

    def index(self, key_owner_df: DataFrame) -> OwnerIndex:
        """Index ``KEY`` and ``OWNER`` pairs whose owners are this snapshot's tenants or sentinels."""
        return OwnerIndex(key_owner_df, lambda: self._once(self._list_names))

    def claims(self, rows: DataFrame, path: Path, sample: Sample = True) -> DataFrame:
        """Add ``OWNER`` (null for shared rows) and ``CONTESTED`` (true if owned by ``SEVERAL``)."""
        if path:
            with_owner_df = self._owner_index(path).attach(
                rows, path[0].column, OWNER, sample
            )
        else:
            with_owner_df = rows.withColumn(OWNER, F.lit(None).cast("string"))
        return with_owner_df.withColumn(CONTESTED, F.col(OWNER).eqNullSafe(SEVERAL))

    def claims_by_route(self, rows: DataFrame, routes: Sequence[Route]) -> DataFrame:
        """Apply ``claims`` using the first matching route for each row."""
        return union_all(
            self._claims_along(*scan) for scan in self._scans(rows, routes)
        )

    def tag(
        self, rows: DataFrame, path: Path, name: str = "owner", sample: Sample = True
    ) -> DataFrame:
        """Add the owner as column ``name``. The path must not contain a to-many hop."""
        if _has_to_many_hop(path):
            raise ValueError("this path can reach several owners; use claims()")
        return (
            self.claims(rows, path, sample)
            .drop(CONTESTED)
            .withColumnRenamed(OWNER, name)
        )

    def tally(
        self,
        rows: DataFrame,
        path: Path,
        by: Sequence[str] = (),
        sums: Sequence[str] = (),
    ) -> DataFrame:
        """Return partial aggregates to sum: ``by``, ``OWNER``, ``CONTESTED``, ``ROWS``, ``sums``.

        If the owner lookup requires a shuffle, rows are pre-aggregated by join key. Only the
        aggregates are then shuffled, and a hot key is reduced to one row per task.
        """
        if path and not self._owner_index(path).is_small:
            group_cols = map(column, dict.fromkeys([path[0].column, *by]))
            sum_exprs = (F.sum(column(name)).alias(name) for name in sums)
            partial_df = rows.groupBy(*group_cols).agg(
                F.count("*").alias(ROWS), *sum_exprs
            )
        else:
            partial_df = rows.withColumn(ROWS, F.lit(1).cast("bigint"))
        with_owner_df = self.claims(partial_df, path, sample=False)
        return with_owner_df.select(
            *map(column, by), OWNER, CONTESTED, ROWS, *map(column, sums)
        )

    def tally_by_route(
        self, rows: DataFrame, routes: Sequence[Route], by: Sequence[str] = ()
    ) -> DataFrame:
        """Apply ``tally`` using the first matching route for each row."""

        def count_subset(subset_df: DataFrame, steps: JoinSteps) -> DataFrame:
            if all(condition is None for _, condition in steps):
                return self.tally(subset_df, steps[0][0] if steps else (), by)
            row_count = F.lit(1).cast("bigint").alias(ROWS)
            return self._claims_along(subset_df, steps).select(
                *map(column, by), OWNER, CONTESTED, row_count
            )

        return union_all(count_subset(*scan) for scan in self._scans(rows, routes))

    def _scans(
        self, rows: DataFrame, routes: Sequence[Route]
    ) -> Iterator[tuple[DataFrame, JoinSteps]]:
        return split_by_scan(
            rows, routes, lambda path: self._owner_index(path).is_small
        )

    def _once(self, compute: Callable[..., Result], *args: Hashable) -> Result:
        """Memoize ``compute(*args)``. Locks are per cache key, so indexes build concurrently."""
        cache_key = (compute.__name__, *args)
        with self._guard:
            lock = self._locks[cache_key]
        with lock:
            if cache_key not in self._results:
                self._results[cache_key] = compute(*args)
            return self._results[cache_key]

    def _claims_along(self, rows: DataFrame, steps: JoinSteps) -> DataFrame:
        if all(condition is None for _, condition in steps):
            return self.claims(rows, steps[0][0] if steps else ())
        owner_cols = [f"{OWNER}_{i}" for i in range(len(steps))]
        for (path, condition), owner_col in zip(steps, owner_cols):
            keyed_df = rows.withColumn(_LINK, F.when(condition, column(path[0].column)))
            rows = self._owner_index(path).attach(keyed_df, _LINK, owner_col)
        with_owner_df = rows.withColumn(OWNER, F.coalesce(*owner_cols)).drop(
            _LINK, *owner_cols
        )
        return with_owner_df.withColumn(CONTESTED, F.col(OWNER).eqNullSafe(SEVERAL))

    def _parents(self, hop: Hop, next_col: str) -> DataFrame:
        parent_df = self.tables[hop.table]
        if hop.where:
            parent_df = parent_df.filter(hop.where)
        return parent_df.select(column(hop.key).alias(KEY), column(next_col))

    def _find_foreign_keys(self, path: Path, tenant: str) -> DataFrame:
        hop, remaining_path = path[0], path[1:]
        if remaining_path:
            join_key = remaining_path[0].column
            keys_df = self.foreign_key_set(remaining_path, tenant).select(
                self._parents(hop, join_key), join_key, True
            )
        else:
            foreign_tenants_df = get_foreign_tenants(
                self.tables, self.directory, tenant
            )
            keys_df = foreign_tenants_df.filter(hop.where or "true").select(
                column(hop.key).alias(KEY)
            )
        keys_df = keys_df.select(KEY)
        return keys_df.dropna().distinct() if hop.to_many else keys_df

    def _find_owners(self, path: Path) -> DataFrame:
        """Return every ``KEY`` and ``OWNER`` pair reachable along the path, including duplicates."""
        hop, remaining_path = path[0], path[1:]
        if not remaining_path:
            return self._parents(hop, self.directory.name).toDF(KEY, OWNER).dropna()
        parent_df = self._parents(hop, remaining_path[0].column)
        return (
            self.claims(parent_df, remaining_path)
            .select(KEY, OWNER)
            .filter(F.col(OWNER).isNotNull())
        )

    def _prepare_foreign_keys(self, path: Path, tenant: str) -> KeySet:
        return KeySet(self.foreign_keys(path, tenant))

    def _list_names(self) -> list[str] | None:
        names_df = self.tables[self.directory.table].select(column(self.directory.name))
        name_rows = names_df.dropna().distinct().take(MAX_PACKED_OWNERS + 1)
        return (
            [name for (name,) in name_rows]
            if len(name_rows) <= MAX_PACKED_OWNERS
            else None
        )

    def _owner_index(self, path: Path) -> OwnerIndex:
        return self._once(self._index_owners, _normalize_path(path))

    def _index_owners(self, path: Path) -> OwnerIndex:
        return self.index(self._once(self._find_owners, path))


def is_owned_by_other_tenant(tenant: Column | str) -> Column:
    """Return a non-null predicate that is true for contested rows and other tenants' rows.

    Requires the ``OWNER`` and ``CONTESTED`` columns added by ``claims``.
    """
    return F.col(CONTESTED) | holds(F.col(OWNER) != tenant)


def split_by_route(
    rows: DataFrame, routes: Sequence[Route]
) -> Iterator[tuple[Path, DataFrame]]:
    """Split rows into one disjoint subset per route, so each is joined only along its own path.

    Rows that match no route are yielded last, with an empty path.
    """
    for route in routes:
        if route.when is None:
            yield route.path, rows
            return
        yield route.path, rows.filter(route.when)
        rows = rows.filter(~holds(route.when))
    yield (), rows


def split_by_scan(
    rows: DataFrame, routes: Sequence[Route], is_small: Callable[[Path], bool]
) -> Iterator[tuple[DataFrame, JoinSteps]]:
    """Split rows into as few disjoint subsets as possible while avoiding unnecessary shuffles.

    Each subset costs one table scan. A route that requires a shuffle join gets its own subset. All
    other routes share the last one, each paired with the condition that selects its rows.
    """
    if all(route.when is None for route in routes):
        yield rows, [(route.path, None) for route in routes[:1] if route.path]
        return
    broadcast_steps, is_unmatched = [], F.lit(True)
    for route in routes:
        condition = "true" if route.when is None else route.when
        is_first_match = is_unmatched & holds(condition)
        is_unmatched = is_unmatched & ~holds(condition)
        if route.path and is_small(route.path):
            broadcast_steps.append((route.path, is_first_match))
        elif route.path:
            yield rows.filter(condition).filter(is_first_match), [(route.path, None)]
            rows = rows.filter(~is_first_match)
    yield rows, broadcast_steps


def _resolve_owner_per_key(key_owner_df: DataFrame) -> DataFrame:
    owner = F.when(F.min(OWNER) == F.max(OWNER), F.min(OWNER)).otherwise(SEVERAL)
    return coalesce_if_small(key_owner_df).groupBy(KEY).agg(owner.alias(OWNER))


def _build_owner_code_lookup(df: DataFrame, owner_by_code: dict[int, str]) -> DataFrame:
    rows = ({_CODE: code, OWNER: name} for code, name in owner_by_code.items())
    return F.broadcast(
        create_local_df(df.sparkSession, rows, f"{_CODE} int, {OWNER} string")
    )


def _normalize_path(path: Path) -> Path:
    """Replace the first hop's column with ``KEY``, since parent ownership doesn't depend on it."""
    return (replace(path[0], column=KEY), *path[1:])


def _has_to_many_hop(path: Path) -> bool:
    return any(hop.to_many for hop in path)
