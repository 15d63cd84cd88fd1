"""Split a multi-tenant database into one stand-alone database per tenant, on Spark."""

from carveout.errors import CarveoutError
from carveout.jobs.extract import extract_tenant, open_source
from carveout.jobs.split import split_all_tenants
from carveout.operators.carver import Carver
from carveout.operators.tenants import Tenant
from carveout.plans import (
    APPLICATION_PLAN,
    FULL_WAREHOUSE_PLAN,
    WAREHOUSE_PLAN,
    SplitPlan,
)
from carveout.session import build_session
from carveout.sources.database import Database
from carveout.sources.snapshot import load_tables
from carveout.sources.tenant_databases import TenantDatabases

__all__ = [
    "APPLICATION_PLAN",
    "FULL_WAREHOUSE_PLAN",
    "WAREHOUSE_PLAN",
    "CarveoutError",
    "Carver",
    "Database",
    "SplitPlan",
    "Tenant",
    "TenantDatabases",
    "build_session",
    "extract_tenant",
    "load_tables",
    "open_source",
    "split_all_tenants",
]
