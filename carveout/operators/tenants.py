"""Look up tenant IDs, types and homes, and validate requested tenants."""

from collections.abc import Iterable, Mapping, Sized
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carveout.errors import TenantError, UnknownTenantError, UntypedTenantError
from carveout.functions.columns import column
from carveout.functions.frames import Tables, create_local_df, union_all
from carveout.operators.joins import lookup_join
from carveout.plans.model import Directory, SplitPlan

# Each job holds its tenant list in driver memory and broadcasts it, so the list size is capped.
MAX_TENANTS_PER_RUN = 50_000

TENANT_SCHEMA = (
    "struct<name: string, id: bigint, type: string, home: bigint, app_name: string>"
)

Targets = Mapping[str, str] | Iterable[tuple[str, str]]


@dataclass(frozen=True)
class Tenant:
    """A target tenant. Ownership resolution needs only the name; some rules use the other fields."""

    name: str
    id: int | None = None
    type: str | None = None
    home: int | None = None
    app_name: str | None = None


def get_foreign_tenants(tables: Tables, directory: Directory, tenant: str) -> DataFrame:
    """Return the directory rows of all other tenants. Rows with a null name are never foreign."""
    return tables[directory.table].filter(column(directory.name) != tenant)


def build_tenant_profiles(tables: Tables, directory: Directory) -> DataFrame:
    """Return one row per ``tenant`` name, with the attributes that a split uses.

    ``own_rows`` counts the directory rows with that name. ``tenant_id`` is their lowest ID and
    ``tenant_type`` is that row's type. ``home`` is the lowest home ID across those rows, or null.
    """
    directory_df = tables[directory.table].select(
        column(directory.name).alias("tenant"),
        column(directory.id).cast("bigint").alias("id"),
        (column(directory.type) if directory.type else F.lit(None))
        .cast("string")
        .alias("type"),
    )
    dfs = [directory_df.withColumn("home", F.lit(None).cast("bigint"))]
    if home := directory.home:
        homes_df = tables[home.table].filter(home.where)
        homes_df = homes_df.select(
            column(home.tenant_column).alias("id"), column(home.id).alias("home")
        )
        dfs.append(
            lookup_join(homes_df, directory_df.drop("type"), ["id"], "inner").drop("id")
        )
    return (
        union_all(dfs, fill=True)
        .dropna(subset="tenant")
        .groupBy("tenant")
        .agg(
            F.min("id").alias("tenant_id"),
            F.min_by("type", "id").alias("tenant_type"),
            F.min("home").alias("home"),
            F.count("id").alias("own_rows"),
        )
    )


def resolve_targets(
    tables: Tables, directory: Directory, extra_names: Iterable[str] = ()
) -> DataFrame:
    """Return a profile and status for every tenant in the directory or in ``extra_names``.

    The status is ``ok``, ``no_type`` or ``unknown``. ``foreign_rows`` counts the directory rows
    whose data an extraction for that name would remove.
    """
    directory_df = tables[directory.table]
    profiles_df = build_tenant_profiles(tables, directory)
    requested_rows = ({"tenant": name} for name in set(extra_names))
    requested_df = create_local_df(
        directory_df.sparkSession, requested_rows, "tenant string"
    )
    named_row_count = directory_df.agg(F.count(column(directory.name))).scalar()
    status = (
        F.when(F.col("own_rows").isNull(), "unknown")
        .when(F.col("tenant_type").isNull(), "no_type")
        .otherwise("ok")
    )
    return union_all(
        [profiles_df, requested_df.join(profiles_df, "tenant", "anti")], fill=True
    ).select(
        "tenant",
        "tenant_id",
        "tenant_type",
        "home",
        (named_row_count - F.zeroifnull("own_rows")).alias("foreign_rows"),
        status.alias("status"),
    )


def list_tenants(
    tables: Tables, directory: Directory, names: Iterable[str] | None = None
) -> list[Tenant]:
    """Return all tenants, or those in ``names``, sorted by ID, with ``app_<id>`` as the app name."""
    profiles_df = build_tenant_profiles(tables, directory)
    if names is not None:
        profiles_df = profiles_df.filter(F.col("tenant").isin(*names))
    tenant_rows = profiles_df.take(MAX_TENANTS_PER_RUN + 1)
    check_tenant_count(tenant_rows)
    return [
        Tenant(
            row.tenant, row.tenant_id, row.tenant_type, row.home, f"app_{row.tenant_id}"
        )
        for row in sorted(tenant_rows, key=lambda row: row.tenant_id)
    ]


def find_tenant(tables: Tables, directory: Directory, name: str) -> Tenant:
    """Look up a tenant by name. If it is not found, return a ``Tenant`` with only the name set."""
    return next(iter(list_tenants(tables, directory, [name])), Tenant(name))


def require_tenants(tables: Tables, plan: SplitPlan, targets: Targets) -> list[Tenant]:
    """Look up (tenant, app name) pairs, raising if any is invalid for the plan.

    Without this check, a misspelled name would make every owned row foreign and produce a database
    with no tenant data.
    """
    app_names: dict[str, str] = {}
    for name, app_name in targets.items() if isinstance(targets, Mapping) else targets:
        if app_names.setdefault(name, app_name) != app_name:
            raise TenantError(f"tenant {name!r} is requested under two app names")
    tenants_by_name = _require_tenants_by_name(
        tables, plan.directory, list(app_names), plan.needs_type
    )
    return [
        replace(tenants_by_name[name], app_name=app_name)
        for name, app_name in app_names.items()
    ]


def require_known_tenant(
    tables: Tables, directory: Directory, tenant: Tenant, typed: bool = False
) -> None:
    """Raise if the tenant is not in the directory. Every job calls this before writing.

    A tenant with an ID is assumed to have been looked up already.
    """
    if tenant.id is None or (typed and tenant.type is None):
        _require_tenants_by_name(tables, directory, [tenant.name], typed)


def _require_tenants_by_name(
    tables: Tables, directory: Directory, names: list[str], typed: bool
) -> dict[str, Tenant]:
    tenants_by_name = {
        tenant.name: tenant for tenant in list_tenants(tables, directory, names)
    }
    unknown_errors = [
        f"tenant {name!r} is unknown" for name in names if name not in tenants_by_name
    ]
    untyped_errors = [
        f"tenant {t.name!r} has no type"
        for t in tenants_by_name.values()
        if typed and t.type is None
    ]
    if unknown_errors or untyped_errors:
        raise (UnknownTenantError if unknown_errors else UntypedTenantError)(
            "; ".join(unknown_errors + untyped_errors)
        )
    return tenants_by_name


def check_tenant_count(tenants: Sized) -> None:
    if len(tenants) > MAX_TENANTS_PER_RUN:
        raise TenantError(
            f"over {MAX_TENANTS_PER_RUN} tenants; name them in several runs"
        )
