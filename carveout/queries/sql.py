"""Shared SQL fragments for the reference queries, in the DuckDB dialect.

They reimplement the ownership rules with plain joins, independently of the plans, so that a bug in
a plan or an operator shows up as a result mismatch.
"""

from carveout.queries.common import TENANT

WITH_OWNERS = """
WITH RECURSIVE
tenants AS (
    SELECT f.name AS tenant, f.id AS tenant_id, f.type AS tenant_type,
           (SELECT min(d.id) FROM departments d JOIN franchise own ON own.id = d.franchise
            WHERE own.name = f.name AND d.department_type = 'Офис') AS home
    FROM franchise f
    WHERE f.id IN (SELECT min(id) FROM franchise WHERE name IS NOT NULL GROUP BY name)),
owned_departments AS (
    SELECT d.*, f.name AS owner FROM departments d LEFT JOIN franchise f ON f.id = d.franchise),
owned_clients AS (
    SELECT c.*, f.name AS owner FROM shop_clients c LEFT JOIN franchise f ON f.id = c.franchise),
owned_users AS (
    SELECT u.*, d.owner FROM app_users u LEFT JOIN owned_departments d ON d.id = u.department_id),
owned_orders AS (
    SELECT o.*, d.owner FROM shop_orders o LEFT JOIN owned_departments d ON d.id = o.department),
owned_prescriptions AS (
    SELECT p.*, o.owner FROM prescriptions p LEFT JOIN owned_orders o ON o.id = p.order_id),
owned_records AS (
    SELECT r.*, o.owner FROM order_records r LEFT JOIN owned_orders o ON o.id = r.order_id),
owned_lines AS (
    SELECT l.*, d.owner
    FROM stock_lines l
    LEFT JOIN stock_docs s ON s.id = l.doc_id
    LEFT JOIN owned_departments d
           ON d.id = CASE WHEN l.kind = 'reevaluationgoods' THEN l.dept_id ELSE s.department END),
document_owners AS (
    SELECT s.id, o.owner FROM stock_docs s JOIN owned_orders o ON o.id = s.order_id
    WHERE s.kind = 'returns'
    UNION
    SELECT s.id, l.owner FROM stock_docs s JOIN owned_lines l ON l.doc_id = s.id
    WHERE s.kind = 'reevaluation' AND l.kind = 'reevaluationgoods'
    UNION
    SELECT s.id, d.owner FROM stock_docs s JOIN owned_departments d ON d.id = s.department
    WHERE s.kind NOT IN ('returns', 'reevaluation'))
"""

RECORD_COLUMNS = (
    "order_id, kind, user_id, employee, amount, note, created_at, synced_at"
)
PROTECTED_USERS = "(1000000000, 1000000001)"
TENANT_LITERAL = f"'{TENANT}'"
TENANT_TYPE_SUBQUERY = (
    f"(SELECT tenant_type FROM tenants WHERE tenant = {TENANT_LITERAL})"
)


def kept(owner_col: str = "owner", tenant: str = TENANT_LITERAL) -> str:
    """Return a predicate matching rows that belong to the tenant or have no owner."""
    return f"coalesce({owner_col} = {tenant}, true)"


def document_kept_sql(doc_alias: str, tenant: str = TENANT_LITERAL) -> str:
    """Return a predicate matching stock documents that no other tenant owns."""
    return f"""NOT EXISTS (
        SELECT 1 FROM document_owners w WHERE w.id = {doc_alias}.id AND w.owner <> {tenant})"""


def rule_kept_sql(rule_alias: str, tenant_type: str = TENANT_TYPE_SUBQUERY) -> str:
    """Return a predicate matching price rules with no grants or a grant for the tenant type."""
    grants_sql = f"""SELECT 1 FROM price_grants g
        WHERE g.category = {rule_alias}.category AND g.rule_id = {rule_alias}.id"""
    return f"(NOT EXISTS ({grants_sql}) OR EXISTS ({grants_sql} AND g.franchise_type = {tenant_type}))"


def reassign_user_sql(user_col: str, tenant: str = TENANT_LITERAL) -> str:
    """Return an expression that replaces other tenants' user IDs with the system user ID."""
    return f"""CASE WHEN (SELECT u.owner FROM owned_users u WHERE u.id = {user_col}) <> {tenant}
        THEN 1000000000 ELSE {user_col} END"""


# Maps each table to its source relation and the predicate for tenant ``t`` to retain row ``x``.
_KEEP_CONDITIONS_BY_TABLE = {
    "franchise": ("franchise", "false"),
    "departments": (
        "owned_departments",
        f"{kept('x.owner', 't.tenant')} OR coalesce(x.department_type = 'Цех', true)",
    ),
    "app_users": (
        "owned_users",
        f"{kept('x.owner', 't.tenant')} OR x.id IN {PROTECTED_USERS}",
    ),
    "innersettings": ("innersettings", "true"),
    "shop_clients": (
        "owned_clients",
        f"{kept('x.owner', 't.tenant')} OR x.id = 1000000002",
    ),
    "shop_orders": ("owned_orders", kept("x.owner", "t.tenant")),
    "prescriptions": ("owned_prescriptions", kept("x.owner", "t.tenant")),
    "order_records": ("owned_records", kept("x.owner", "t.tenant")),
    "stock_docs": ("stock_docs", document_kept_sql("x", "t.tenant")),
    "stock_lines": ("owned_lines", kept("x.owner", "t.tenant")),
    "price_rules": ("price_rules", rule_kept_sql("x", "t.tenant_type")),
    "price_grants": ("price_grants", "false"),
}

_TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"""
    SELECT t.tenant, t.tenant_id, '{table}' AS table_name,
           (SELECT count(*) FROM {table}) AS rows_read,
           (SELECT count(*) FROM {relation} x WHERE {condition}) AS rows_left
    FROM tenants t WHERE t.tenant_type IS NOT NULL"""
    for table, (relation, condition) in _KEEP_CONDITIONS_BY_TABLE.items()
)

WITH_DATABASE_SIZES = f"{WITH_OWNERS}, database_sizes AS ({_TABLE_COUNTS_SQL})"
