from statistics import mean

import pytest

from carveout.operators.classify import BackoffModel
from carveout.queries import predictions
from carveout.queries.sql import WITH_OWNERS
from tests.compare import to_multiset

ORDERS = "owned_orders"
CLIENTS = "(FROM owned_clients WHERE id <> 1000000002)"

SELLER_TENANT_SQL = "(SELECT owner FROM owned_users WHERE id = x.seller_id)"
MOST_COMMON_TENANT_BY_CITY_SQL = f"""(
    SELECT owner FROM {CLIENTS} WHERE city = x.city AND id % 5 <> 0 AND owner IS NOT NULL
    GROUP BY owner ORDER BY count(*) DESC, owner LIMIT 1)"""

parametrize_models = pytest.mark.parametrize(
    ("predict", "rows", "rule_of_thumb"),
    [
        (predictions.predict_order_owner, ORDERS, SELLER_TENANT_SQL),
        (predictions.predict_client_owner, CLIENTS, MOST_COMMON_TENANT_BY_CITY_SQL),
    ],
    ids=["orders", "clients"],
)


@parametrize_models
def test_model_outperforms_heuristic_baseline(
    spark, sample, predict, rows, rule_of_thumb
):
    holdout_rows = predict(spark, sample.path).dropna(subset="actual_tenant").collect()
    is_correct = [row.predicted_tenant == row.actual_tenant for row in holdout_rows]
    ((baseline_correct_count,),) = sample.rows(
        f"{WITH_OWNERS} SELECT count(*) FROM {rows} x WHERE id % 5 = 0 AND owner = {rule_of_thumb}"
    )
    assert sum(is_correct) > baseline_correct_count
    assert mean(row.confidence for row in holdout_rows) == pytest.approx(
        mean(is_correct), abs=0.07
    )


@parametrize_models
@pytest.mark.parametrize("snapshot", ["messy", "idle"])
@pytest.mark.usefixtures("no_broadcast")
def test_holdout_and_unlabeled_rows_get_a_known_label(
    spark, request, snapshot, predict, rows, rule_of_thumb
):
    snapshot = request.getfixturevalue(snapshot)
    all_rows = snapshot.rows(f"{WITH_OWNERS} SELECT id, owner FROM {rows}")
    rows_to_score = [
        (id_, owner) for id_, owner in all_rows if id_ % 5 == 0 or owner is None
    ]
    training_labels = {owner for id_, owner in set(all_rows) - set(rows_to_score)}

    scored_rows = predict(spark, snapshot.path).collect()
    assert to_multiset(row[:2] for row in scored_rows) == to_multiset(rows_to_score)
    assert all(
        row.predicted_tenant in training_labels and 0 < row.confidence <= 1
        for row in scored_rows
    )


def test_unseen_feature_combination_backs_off_to_stronger_features(frame):
    training_rows = (
        [("x", 1, "a")] * 6
        + [("y", 1, "b")] * 3
        + [(None, 1, "c")] * 3
        + [("x", 1, None)] * 9
    )
    train_df = frame(training_rows, "city string, area int, owner string")
    model = BackoffModel.fit(train_df, ["city", "area"], "owner")
    test_df = frame(
        [("y", 1), ("y", 2), (None, None), ("z", 1)], "city string, area int"
    )

    prior = 3 / 12
    city_confidence = (3 + 2 * prior) / 5
    assert to_multiset(model.predict(test_df, "guess")) == to_multiset(
        [
            ("y", 1, "b", (3 + 2 * city_confidence) / 5),
            ("y", 2, "b", city_confidence),
            (None, None, "c", city_confidence),
            ("z", 1, "a", 0.5),
        ]
    )
