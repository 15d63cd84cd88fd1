"""Test the chain operators and linkage queries against pure-Python graph traversals."""

import random
from collections import defaultdict

import pytest

from carveout.operators import chains
from carveout.queries import linkage
from carveout.queries.sql import WITH_OWNERS
from tests.compare import assert_matches_sql, to_multiset
from tests.snapshots import ANONYMOUS, Snapshot, edge_case_rows

LINKS_SCHEMA = "node bigint, next bigint"
CHAIN_LENGTH = 300


@pytest.fixture(scope="module")
def long_chains(tmp_path_factory) -> Snapshot:
    """Chains and cycles of orders, where each order references the previous order's prescription."""
    orders, prescriptions = [], []
    own_dept, foreign_dept = 11, 20
    dept_patterns = [
        (foreign_dept, None, None),
        (own_dept, foreign_dept, own_dept),
        (None, None, None),
        (own_dept, None, foreign_dept),
    ]
    for i, (first, middle, last) in enumerate(dept_patterns * 2):
        ids = random.Random(i).sample(range(1000 * i, 1000 * (i + 1)), CHAIN_LENGTH)
        departments = [first, *[middle] * (CHAIN_LENGTH - 2), last]
        prescription_ids = [ids[-1] if i >= len(dept_patterns) else None, *ids[:-1]]
        orders += zip(ids, departments, prescription_ids)
        prescriptions += zip(ids, ids)
    tables = {**edge_case_rows(), "shop_orders": orders, "prescriptions": prescriptions}
    return Snapshot.write(tmp_path_factory.mktemp("chains"), tables)


@pytest.fixture(scope="module")
def through_clients(tmp_path_factory) -> Snapshot:
    """A path that starts at one owned order and repeats client -> order -> prescription."""
    steps = range(1, CHAIN_LENGTH // 3 + 1)
    path_orders = [(step, None, step, step) for step in steps]
    leaf_orders = [(1000 + step, None, None, step) for step in steps]
    tables = {
        "shop_clients": [(step,) for step in steps],
        "shop_orders": [(0, 11, None, 1), *path_orders, *leaf_orders],
        "prescriptions": [(step, None, step + 1) for step in steps],
    }
    return Snapshot.write(
        tmp_path_factory.mktemp("clients"), {**edge_case_rows(), **tables}
    )


@pytest.fixture(params=["sample", "messy", "long_chains", "through_clients", "idle"])
def snapshot(request) -> Snapshot:
    if request.param == "messy":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(request.param)


@pytest.fixture
def passes(monkeypatch) -> list[str]:
    """Record the label of each iteration that a chain operator runs."""
    labels, original = [], chains.materialize_counting

    def materialize_spy(df, label, condition):
        labels.append(label)
        return original(df, label, condition)

    monkeypatch.setattr(chains, "materialize_counting", materialize_spy)
    return labels


def generate_random_links(seed: int) -> dict[int, int | None]:
    """Generate a successor map of trees, plus cycles of lengths 1 to 17 with trees attached."""
    rng = random.Random(seed)
    links = {node: rng.choice([None, *range(-20, 420)]) for node in range(400)}
    nodes = iter(rng.sample(range(400), 400))
    for length in range(1, 18):
        cycle = [next(nodes) for _ in range(length)]
        links |= zip(cycle, cycle[1:] + cycle[:1])
    return links


def traverse_links(links: dict, node: int) -> list[int]:
    visited = [node]
    while (
        successor := links.get(visited[-1])
    ) is not None and successor not in visited:
        visited.append(successor)
    return visited


def compute_distances(adjacency: dict, start) -> dict:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def graph(snapshot: Snapshot, with_clients: bool) -> tuple[dict, dict]:
    """Return the owner map and the undirected adjacency map, both keyed by (table, id)."""
    owners = {}
    adjacency = defaultdict(set)
    edges = []
    for table, view, column, referenced_table in [
        ("shop_orders", "owned_orders", "prescription_id", "prescriptions"),
        ("prescriptions", "owned_prescriptions", "order_id", "shop_orders"),
    ]:
        rows = snapshot.rows(
            f"{WITH_OWNERS} SELECT id, owner, {column}, client_id FROM {view}"
        )
        for id_, owner, foreign_key, client_id in rows:
            owners[table, id_] = owner
            edges += [
                ((table, id_), (referenced_table, foreign_key)),
                ((table, id_), ("client", client_id)),
            ]
    clients = snapshot.rows(
        f"SELECT 'client', id FROM shop_clients WHERE id <> {ANONYMOUS}"
    )
    nodes = owners.keys() | (clients if with_clients else [])
    for src, dst in edges:
        if dst in nodes:
            adjacency[src].add(dst)
            adjacency[dst].add(src)
    return owners, adjacency


@pytest.mark.parametrize("seed", [1, 2])
def test_find_chain_ends_matches_python_traversal(frame, seed):
    links, expected = generate_random_links(seed), []
    for path in (traverse_links(links, node) for node in links):
        cycle_start = links.get(path[-1])
        if cycle_start not in (None, path[-1]):
            expected.append((path[0], min(path[path.index(cycle_start) :]), None))
        elif len(path) > 1:
            expected.append((path[0], path[-1], len(path) - 1))
    assert to_multiset(
        chains.find_chain_ends(frame(links.items(), LINKS_SCHEMA))
    ) == to_multiset(expected)


@pytest.mark.parametrize("seed", [1, 2])
def test_find_reachable_nodes_matches_python_traversal(frame, seed):
    links = generate_random_links(seed)
    start_nodes = range(0, 400, 23)
    expected = {}
    for start in start_nodes:
        for distance, node in enumerate(traverse_links(links, start)):
            expected[node] = min(distance, expected.get(node, distance))
    reachable_df = chains.find_reachable_nodes(
        frame(links.items(), LINKS_SCHEMA), frame(zip(start_nodes), "node bigint")
    )
    assert to_multiset(reachable_df) == to_multiset(expected.items())


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (linkage.cascade_prune, linkage.CASCADE_PRUNE_SQL),
        (linkage.reference_closure, linkage.REFERENCE_CLOSURE_SQL),
    ],
    ids=["cascade", "closure"],
)
def test_long_chains_converge_in_logarithmic_iterations(
    spark, long_chains, passes, query, statement
):
    assert_matches_sql(query(spark, long_chains.path), long_chains.sql(statement))
    assert len(passes) <= CHAIN_LENGTH.bit_length() + 2


def test_entangled_order_groups_match_connected_components(spark, snapshot):
    owners, adjacency = graph(snapshot, with_clients=False)
    expected = {}
    for table, id_ in owners:
        if table == "shop_orders" and id_ not in expected:
            orders = [
                node
                for node in compute_distances(adjacency, (table, id_))
                if node[0] == table
            ]
            tenants = {owners[order] for order in orders} - {None}
            expected |= {
                order: (min(orders)[1], len(orders), len(tenants))
                for _, order in orders
            }
    groups_df = linkage.entangled_order_groups(spark, snapshot.path)
    assert to_multiset(groups_df) == to_multiset(
        (id_, *group) for id_, group in expected.items()
    )


def test_infers_owners_from_nearest_owned_order(spark, snapshot, passes):
    owners, adjacency = graph(snapshot, with_clients=True)
    expected = []
    for node in (node for node, owner in owners.items() if owner is None):
        owned_orders = [
            (hops, candidate[1], owners[candidate])
            for candidate, hops in compute_distances(adjacency, node).items()
            if candidate[0] == "shop_orders" and owners[candidate] is not None
        ]
        hops, source_order_id, tenant = min(owned_orders, default=(None, None, None))
        expected.append((*node, source_order_id, hops, tenant))
    assert to_multiset(linkage.infer_order_owners(spark, snapshot.path)) == to_multiset(
        expected
    )
    assert passes.count("nearest") <= 3 * CHAIN_LENGTH.bit_length()
