"""Declarative data ownership model and built-in split plans."""

from carveout.plans.application import APPLICATION_PLAN
from carveout.plans.model import (
    Assign,
    Directory,
    Entitlement,
    Home,
    Hop,
    Path,
    Reassign,
    Reference,
    Route,
    SplitPlan,
    TableRule,
    TenantValue,
    owned_by,
)
from carveout.plans.warehouse import FULL_WAREHOUSE_PLAN, WAREHOUSE_PLAN

__all__ = [
    "APPLICATION_PLAN",
    "FULL_WAREHOUSE_PLAN",
    "WAREHOUSE_PLAN",
    "Assign",
    "Directory",
    "Entitlement",
    "Home",
    "Hop",
    "Path",
    "Reassign",
    "Reference",
    "Route",
    "SplitPlan",
    "TableRule",
    "TenantValue",
    "owned_by",
]
