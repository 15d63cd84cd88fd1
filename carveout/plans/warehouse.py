"""Split plans for the warehouse layout, where related tables are unioned by kind or category.

``WAREHOUSE_PLAN`` covers the twelve core tables, and ``FULL_WAREHOUSE_PLAN`` covers all sixteen.
"""

from collections.abc import Iterable
from dataclasses import replace

from carveout.plans import optics
from carveout.plans.application import EMPTIED_TABLES
from carveout.plans.model import (
    Entitlement,
    Hop,
    Path,
    Reassign,
    Reference,
    Route,
    SplitPlan,
    TableRule,
    owned_by,
)
from carveout.plans.optics import (
    ANONYMOUS_CLIENT,
    SYSTEM_USER,
    via_department,
    via_franchise,
)

IS_RETURN = "kind = 'returns'"
IS_RETURN_LINE = "kind IN ('returnedgoods', 'servicesreturns')"
IS_REPRICING = "kind = 'reevaluation'"
IS_REPRICING_LINE = "kind = 'reevaluationgoods'"
IS_PURCHASE = "kind IN ('orderstosuppliers', 'supplies')"
IS_PURCHASE_LINE = "kind IN ('orderstosuppliersgoods', 'orderstosupplierscomments')"

VIA_ORDER: Path = (Hop("order_id", "shop_orders"), *via_department("department"))
VIA_CLIENT: Path = (Hop("client_id", "shop_clients"), *via_franchise())
VIA_PRESCRIPTION: Path = (Hop("prescription_id", "prescriptions"), *VIA_ORDER)
VIA_DOCUMENT: Path = (Hop("doc_id", "stock_docs"), *via_department("department"))
VIA_REPRICING_LINES: Path = (
    Hop("id", "stock_lines", key="doc_id", where=IS_REPRICING_LINE, to_many=True),
    *via_department("dept_id"),
)

PRICE_GRANTS = Entitlement(
    "price_grants",
    keys={"id": "rule_id", "category": "category"},
    type_column="franchise_type",
)


def via_user(column: str) -> Path:
    """Return the ownership path for a column that references a staff user."""
    return (Hop(column, "app_users"), *via_department("department_id"))


def _reassign_to_system_user(
    *columns: str, when: str | None = None
) -> tuple[Reassign, ...]:
    return tuple(Reassign(via_user(column), SYSTEM_USER, when) for column in columns)


WAREHOUSE_PLAN = SplitPlan(
    directory=optics.DIRECTORY,
    rules={
        "franchise": optics.EMPTIED_RULE,
        "departments": optics.DEPARTMENTS_RULE,
        "app_users": optics.USERS_RULE,
        "innersettings": optics.SETTINGS_RULE,
        "shop_clients": optics.CLIENTS_RULE,
        "shop_orders": owned_by(via_department("department")),
        "prescriptions": owned_by(VIA_ORDER),
        "order_records": owned_by(
            VIA_ORDER, reassign=_reassign_to_system_user("user_id", "employee")
        ),
        "stock_docs": TableRule(
            routes=(
                Route(VIA_ORDER, when=IS_RETURN),
                Route(VIA_REPRICING_LINES, when=IS_REPRICING),
                Route(via_department("department")),
            ),
            reassign=_reassign_to_system_user("user_id", when=IS_PURCHASE),
        ),
        "stock_lines": TableRule(
            routes=(
                Route(via_department("dept_id"), when=IS_REPRICING_LINE),
                Route(VIA_DOCUMENT),
            ),
            reassign=_reassign_to_system_user("user_id", when=IS_PURCHASE_LINE),
        ),
        "price_rules": TableRule(entitlement=PRICE_GRANTS),
        "price_grants": optics.EMPTIED_RULE,
    },
    references=(
        Reference("departments", "franchise", "franchise"),
        Reference("app_users", "department_id", "departments"),
        Reference("shop_clients", "franchise", "franchise"),
        Reference("shop_orders", "department", "departments"),
        Reference("shop_orders", "prescription_id", "prescriptions"),
        Reference(
            "shop_orders", "client_id", "shop_clients", fallback=ANONYMOUS_CLIENT
        ),
        Reference("shop_orders", "seller_id", "app_users", fallback=SYSTEM_USER),
        Reference("prescriptions", "order_id", "shop_orders"),
        Reference(
            "prescriptions", "client_id", "shop_clients", fallback=ANONYMOUS_CLIENT
        ),
        Reference("order_records", "order_id", "shop_orders"),
        Reference("order_records", "user_id", "app_users", fallback=SYSTEM_USER),
        Reference("order_records", "employee", "app_users", fallback=SYSTEM_USER),
        Reference("stock_docs", "department", "departments"),
        Reference("stock_docs", "order_id", "shop_orders"),
        Reference("stock_docs", "user_id", "app_users", fallback=SYSTEM_USER),
        Reference("stock_lines", "doc_id", "stock_docs"),
        Reference("stock_lines", "dept_id", "departments"),
        Reference("stock_lines", "user_id", "app_users", fallback=SYSTEM_USER),
        Reference("price_grants", "rule_id", "price_rules", scope="category"),
    ),
)


def _kind_in(*kinds: str) -> str:
    return f"kind IN ({', '.join(map(repr, kinds))})"


def _via_offer(kind: str) -> Path:
    """Return the ownership path through an offer. Offer IDs are only unique within a kind."""
    return (Hop("offer_id", "offers", where=_kind_in(kind)), *via_franchise())


_VIA_GOODS: Path = (Hop("goods_id", "goods"), *via_department("location"))
_IS_DISCOUNT_LINK = _kind_in("discountsdepartments", "discountsdetalizations")

_EXTRA_TABLE_RULES = {
    "goods": owned_by(via_department("location")),
    "offers": optics.franchise_owned("franchise"),
    "side_records": TableRule(
        routes=(
            Route(_VIA_GOODS, when=_kind_in(*optics.CATEGORIES)),
            Route(_via_offer("discounts"), when=_IS_DISCOUNT_LINK),
            Route(_via_offer("servicestypes"), when=_kind_in("servicestypes_groups")),
            Route(VIA_CLIENT, when=_kind_in("clientscomments")),
            Route(via_user("user_id"), when=_kind_in("newsusers")),
            Route(VIA_DOCUMENT, when=_kind_in("revisionsusers")),
            Route(via_department("department_id")),
        )
    ),
    "lookups": TableRule(
        junk=f"{_kind_in(*EMPTIED_TABLES)} OR (kind = 'cities' AND name = '{optics.JUNK_CITY}')"
    ),
}

FULL_WAREHOUSE_PLAN = replace(
    WAREHOUSE_PLAN,
    rules={**WAREHOUSE_PLAN.rules, **_EXTRA_TABLE_RULES},
    references=(
        *WAREHOUSE_PLAN.references,
        Reference("goods", "location", "departments"),
        Reference("offers", "franchise", "franchise"),
        Reference("stock_lines", "goods_id", "goods"),
        Reference("side_records", "department_id", "departments"),
        Reference("side_records", "user_id", "app_users", fallback=SYSTEM_USER),
        Reference("side_records", "news_id", "lookups"),
        Reference("side_records", "doc_id", "stock_docs"),
        Reference(
            "side_records", "client_id", "shop_clients", fallback=ANONYMOUS_CLIENT
        ),
        Reference("side_records", "goods_id", "goods"),
    ),
)


def select_plan(tables: Iterable[str]) -> SplitPlan:
    """Return the full plan if the source has any non-core table it covers, else the core plan.

    The core plan would copy those tables to every tenant unfiltered.
    """
    return (
        FULL_WAREHOUSE_PLAN
        if _EXTRA_TABLE_RULES.keys() & set(tables)
        else WAREHOUSE_PLAN
    )
