"""Graph queries over the transitive, cross-tenant references between orders and prescriptions.

An order references the prescription it fulfills, and a prescription references the order it was
issued with. Over a client's visits, these references form chains and cycles that a split by owner
can break. A row is "foreign" if it is owned by another tenant.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carveout.functions.frames import union_all
from carveout.operators.chains import (
    find_chain_ends,
    find_nearest_sources,
    find_reachable_nodes,
)
from carveout.operators.joins import lookup_join
from carveout.operators.ownership import KEY, Ownership
from carveout.operators.packing import KeySet
from carveout.operators.prune import prune
from carveout.plans import Hop
from carveout.plans.optics import ANONYMOUS_CLIENT, via_department
from carveout.plans.warehouse import VIA_ORDER
from carveout.queries.common import TENANT, load_ownership
from carveout.queries.sql import TENANT_LITERAL, WITH_OWNERS, kept
from carveout.sources.scratch import materialize
from carveout.sources.snapshot import Source

ORDERS = "shop_orders"
PRESCRIPTIONS = "prescriptions"
CLIENTS = "shop_clients"

_NODE_TABLES = (ORDERS, PRESCRIPTIONS, CLIENTS)
_VIA_DEPARTMENT = via_department("department")


def cascade_prune(
    spark: SparkSession, source: Source, tenant: str = TENANT
) -> DataFrame:
    """Return the rows that a cascading delete of the foreign orders removes, with their depth.

    A non-foreign order is removed if and only if its prescription chain reaches a foreign order.
    """
    ownership = load_ownership(spark, source, ORDERS, PRESCRIPTIONS)
    orders = ownership.tables[ORDERS]
    prescriptions = ownership.tables[PRESCRIPTIONS]
    prescription_refs = prescriptions.select("id", "order_id")
    foreign_order_keys = ownership.foreign_keys(VIA_ORDER, tenant)

    candidate_orders = prune(
        orders.dropna(subset="prescription_id"), ownership, _VIA_DEPARTMENT, tenant
    )
    edges = lookup_join(
        candidate_orders,
        prescription_refs,
        {"prescription_id": "id"},
        "inner",
        sample=orders,
    )
    chain_ends = find_chain_ends(
        edges.select(F.col("id").alias("node"), F.col("order_id").alias("next"))
    )
    dependent_orders = lookup_join(
        chain_ends, foreign_order_keys, {"end": KEY}, "semi"
    ).select(F.col("node").alias(KEY), (2 * F.col("distance")).alias("depth"))
    removed_orders = dependent_orders.unionByName(
        foreign_order_keys.withColumn("depth", F.lit(0))
    )
    removed_prescriptions = lookup_join(
        prescription_refs, removed_orders, {"order_id": KEY}, "inner"
    )
    return union_all(
        [
            _select_with_table_name(
                removed_orders,
                ORDERS,
                KEY,
                F.col("depth").cast("int").alias("removal_depth"),
            ),
            _select_with_table_name(
                removed_prescriptions,
                PRESCRIPTIONS,
                "id",
                (F.col("depth") + 1).cast("int").alias("removal_depth"),
            ),
        ]
    )


_WITH_LINKED_ROWS = f"""{WITH_OWNERS},
linked_rows AS (
    SELECT 'shop_orders' AS table_name, id, owner, 'prescriptions' AS next_table,
           prescription_id AS next_id
    FROM owned_orders
    UNION ALL SELECT 'prescriptions', id, owner, 'shop_orders', order_id FROM owned_prescriptions)
"""

CASCADE_PRUNE_SQL = f"""{_WITH_LINKED_ROWS},
removed AS (
    SELECT 'shop_orders' AS table_name, id, 0 AS removal_depth
    FROM owned_orders WHERE owner <> {TENANT_LITERAL}
    UNION ALL
    SELECT n.table_name, n.id, r.removal_depth + 1
    FROM removed r JOIN linked_rows n ON n.next_table = r.table_name AND n.next_id = r.id
    WHERE n.table_name = 'prescriptions' OR {kept("n.owner")})
SELECT * FROM removed
"""


def reference_closure(
    spark: SparkSession, source: Source, tenant: str = TENANT
) -> DataFrame:
    """Return the minimal set of foreign orders and prescriptions needed for referential integrity.

    A retained prescription never references a foreign order, so every path into foreign rows starts
    at a prescription, and it is enough to traverse from one foreign prescription to the next.
    """
    ownership = load_ownership(spark, source, ORDERS, PRESCRIPTIONS)
    orders = ownership.tables[ORDERS]
    prescriptions = ownership.tables[PRESCRIPTIONS]
    foreign_orders = (
        ownership.tag(orders, _VIA_DEPARTMENT, "owner_name")
        .filter(F.col("owner_name") != tenant)
        .select("id", "owner_name", F.col("prescription_id").alias("next"))
    )
    prescription_refs = prescriptions.select(F.col("id").alias("node"), "order_id")
    foreign_prescriptions = lookup_join(
        prescription_refs, foreign_orders, {"order_id": "id"}, "inner"
    )
    foreign_prescriptions = materialize(foreign_prescriptions, "foreign")

    referenced_ids = prune(orders, ownership, _VIA_DEPARTMENT, tenant).select(
        F.col("prescription_id").alias("node")
    )
    start_nodes = lookup_join(
        referenced_ids.dropna().distinct(),
        foreign_prescriptions,
        ["node"],
        "semi",
        sample=False,
    )
    distances = find_reachable_nodes(
        foreign_prescriptions.select("node", "next"), start_nodes
    )
    reachable_prescriptions = lookup_join(
        distances, foreign_prescriptions, ["node"], "inner", sample=False
    ).withColumn("hops", (2 * F.col("distance") + 1).cast("int"))
    reachable_orders = reachable_prescriptions.groupBy("order_id", "owner_name").agg(
        (F.min("hops") + 1).alias("hops")
    )
    return _select_with_table_name(
        reachable_prescriptions, PRESCRIPTIONS, "node", "owner_name", "hops"
    ).unionByName(
        _select_with_table_name(
            reachable_orders, ORDERS, "order_id", "owner_name", "hops"
        )
    )


REFERENCE_CLOSURE_SQL = f"""{_WITH_LINKED_ROWS},
walks AS (
    SELECT *, 0 AS hops, []::VARCHAR[] AS seen FROM linked_rows WHERE {kept()}
    UNION ALL
    SELECT n.*, w.hops + 1, list_append(w.seen, n.table_name || n.id)
    FROM walks w JOIN linked_rows n ON n.table_name = w.next_table AND n.id = w.next_id
    WHERE n.owner <> {TENANT_LITERAL} AND NOT list_contains(w.seen, n.table_name || n.id))
SELECT table_name, id, owner AS owner_name, min(hops) AS hops FROM walks WHERE hops > 0 GROUP BY ALL
"""


def entangled_order_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order with the ID, order count and tenant count of its connected component."""
    ownership = load_ownership(spark, source, ORDERS, PRESCRIPTIONS)
    orders = ownership.tables[ORDERS]
    prescriptions = ownership.tables[PRESCRIPTIONS]
    order_refs = orders.select(F.col("id").alias("node"), "prescription_id").dropna()

    # Represent each prescription by its own order or, if that is missing, by the lowest order ID
    # that references it.
    first_orders = order_refs.groupBy("prescription_id").agg(
        F.min("node").alias("first_user")
    )
    representatives = KeySet(orders.select("id")).mark(
        prescriptions, "order_id", "has_order"
    )
    representatives = lookup_join(
        representatives, first_orders, {"id": "prescription_id"}, "inner", sample=False
    )
    representatives = representatives.selectExpr(
        "id", "if(has_order, order_id, first_user) AS next"
    )
    chain_ends = find_chain_ends(
        lookup_join(order_refs, representatives, {"prescription_id": "id"}, "inner")
    )

    tagged_orders = ownership.tag(orders.select("id", "department"), _VIA_DEPARTMENT)
    members = lookup_join(
        tagged_orders, chain_ends.select("node", "end"), {"id": "node"}, sample=False
    )
    members = members.select("id", "owner", F.coalesce("end", "id").alias("end"))
    members = materialize(members, "groups")
    groups = (
        members.groupBy("end", "owner")
        .agg(F.min("id").alias("lowest"), F.count("*").alias("orders"))
        .groupBy("end")
        .agg(
            F.min("lowest").alias("group_id"),
            F.sum("orders").alias("group_orders"),
            F.count("owner").alias("group_tenants"),
        )
    )
    return lookup_join(members.select("id", "end"), groups, ["end"], "inner").drop(
        "end"
    )


def infer_order_owners(spark: SparkSession, source: Source) -> DataFrame:
    """Return the nearest owned order and its owner for each ownerless order and prescription.

    Distance is measured in hops through orders, prescriptions and non-anonymous clients. Nearly all
    rows are adjacent to an owned order and are resolved by a single aggregation; only the rest need
    a graph search.
    """
    ownership = load_ownership(spark, source, *_NODE_TABLES)
    orders = ownership.tag(ownership.tables[ORDERS], _VIA_DEPARTMENT)
    prescriptions = ownership.tables[PRESCRIPTIONS].select(
        "id", "order_id", "client_id"
    )
    prescriptions = materialize(
        ownership.tag(prescriptions, VIA_ORDER), "prescriptions"
    )

    nodes = materialize(_seed_node_sources(ownership, orders, prescriptions), "nodes")
    edges = materialize(
        _get_edges_to_unresolved_nodes(nodes, orders, prescriptions), "arcs"
    )
    second_hop = edges.dropna(subset="source").select(
        F.col("next").alias("node"), F.lit(2).alias("hops"), "source"
    )
    multi_hop_sources = find_nearest_sources(
        edges.filter(F.col("source").isNull()), second_hop
    )

    ownerless_nodes = nodes.filter("ownerless").select(
        "node", F.col("source").alias("adjacent")
    )
    nearest_orders = lookup_join(
        ownerless_nodes, multi_hop_sources, ["node"], sample=False
    ).select(
        F.lit(list(_NODE_TABLES))[F.col("node.table")].alias("table_name"),
        "node.id",
        F.coalesce("adjacent", "source").alias("source_order"),
        F.when(F.col("adjacent").isNotNull(), 1).otherwise(F.col("hops")).alias("hops"),
    )
    return ownership.tag(
        nearest_orders,
        (Hop("source_order", ORDERS), *_VIA_DEPARTMENT),
        "proposed_tenant",
    )


def _seed_node_sources(
    ownership: Ownership, orders: DataFrame, prescriptions: DataFrame
) -> DataFrame:
    """Return all nodes except owned orders, with the lowest adjacent owned order as ``source``."""
    has_owner = F.col("owner").isNotNull()
    clients = ownership.tables[CLIENTS].filter(F.col("id") != ANONYMOUS_CLIENT)
    referenced_nodes = F.array(
        _node_struct(PRESCRIPTIONS, "prescription_id"),
        _node_struct(CLIENTS, "client_id"),
    )
    node_dfs = [
        orders.filter(~has_owner).select(
            _node_struct(ORDERS, "id"), F.lit(True).alias("ownerless")
        ),
        clients.select(_node_struct(CLIENTS, "id"), F.lit(False).alias("ownerless")),
        prescriptions.select(
            _node_struct(PRESCRIPTIONS, "id"),
            (~has_owner).alias("ownerless"),
            F.when(has_owner, F.col("order_id")).alias("source"),
        ),
        orders.filter(has_owner).select(
            F.explode(referenced_nodes).alias("node"), F.col("id").alias("source")
        ),
    ]
    return (
        union_all(node_dfs, fill=True)
        .groupBy("node")
        .agg(F.max("ownerless").alias("ownerless"), F.min("source").alias("source"))
        .dropna(subset="ownerless")
    )


def _get_edges_to_unresolved_nodes(
    nodes: DataFrame, orders: DataFrame, prescriptions: DataFrame
) -> DataFrame:
    """Return the edges that end at a node with no source, each with its start node's ``source``.

    References are followed in both directions.
    """
    ownerless_orders = orders.filter(F.col("owner").isNull())
    edges = _build_edges(
        ownerless_orders, ORDERS, _node_struct(PRESCRIPTIONS, "prescription_id")
    ).unionByName(
        _build_edges(prescriptions, PRESCRIPTIONS, _node_struct(ORDERS, "order_id"))
    )
    unresolved_keys = KeySet(nodes.filter(F.col("source").isNull()).select("node.*"))
    incoming_edges = unresolved_keys.select(
        edges.select("*", "next.*"), "id", inside=True
    ).select(edges.columns)
    return lookup_join(
        incoming_edges, nodes.select("node", "source"), ["node"], "inner", sample=edges
    )


def _build_edges(df: DataFrame, table: str, next_node: Column) -> DataFrame:
    """Build bidirectional edges from each row to the next node in its chain and to its client."""
    row_node = _node_struct(table, "id")
    client_node = _node_struct(CLIENTS, "client_id")
    endpoints = [
        (row_node, next_node),
        (next_node, row_node),
        (row_node, client_node),
        (client_node, row_node),
    ]
    edges = (
        F.struct(
            start.alias("node"),
            end.alias("next"),
            F.lit(position == 0).alias("chained"),
        )
        for position, (start, end) in enumerate(endpoints)
    )
    has_both_endpoints = F.col("node.id").isNotNull() & F.col("next.id").isNotNull()
    return df.select(F.inline(F.array(*edges))).filter(has_both_endpoints)


def _node_struct(table: str, key: str) -> Column:
    table_index = F.lit(_NODE_TABLES.index(table))
    return F.struct(F.col(key).alias("id"), table_index.alias("table")).alias("node")


def _select_with_table_name(
    df: DataFrame, table: str, key: str, *columns: Column | str
) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.col(key).alias("id"), *columns)
