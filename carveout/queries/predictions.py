"""Predict owners for unowned rows so that they need not be copied to every tenant.

Each model is trained on 80% of the owned rows. The remaining 20% is a holdout set that is scored
along with the unowned rows and includes ``actual_tenant``, so accuracy can be measured directly
from the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carveout.operators.classify import BackoffModel
from carveout.plans import warehouse
from carveout.plans.optics import ANONYMOUS_CLIENT
from carveout.queries.common import build_selection_carver
from carveout.sources.scratch import materialize
from carveout.sources.snapshot import Source

HOLDOUT_MODULUS = 5

# Number of trailing subscriber digits in a phone number; the remaining prefix identifies the area.
SUBSCRIBER_DIGITS = 7


def predict_order_owner(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each order's tenant from its seller and client, without using its department.

    The seller's tenant is the primary feature. The client's tenant and the seller id correct for
    staff who have transferred. The anonymous client is assigned to the distributor and has no
    predictive value, so its tenant is ignored.
    """
    carver = build_selection_carver(
        spark, source, "app_users", "shop_clients", "shop_orders"
    )
    source_orders = carver.tables["shop_orders"]
    ownership = carver.ownership
    orders = carver.with_owner("shop_orders")
    orders = ownership.tag(
        orders, warehouse.via_user("seller_id"), "seller_tenant", sample=source_orders
    )
    orders = ownership.tag(
        orders, warehouse.VIA_CLIENT, "client_tenant", sample=source_orders
    )
    known_client_tenant = F.when(
        F.col("client_id") != ANONYMOUS_CLIENT, F.col("client_tenant")
    )
    feature_cols = ("seller_tenant", "client_tenant", "seller_id")
    examples = orders.withColumn("client_tenant", known_client_tenant).select(
        "id", "owner", *feature_cols
    )
    return _evaluate_and_predict(materialize(examples, "examples"), feature_cols)


def predict_client_owner(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each client's tenant from their city and phone area code."""
    clients = build_selection_carver(spark, source, "shop_clients").with_owner(
        "shop_clients"
    )
    digits = F.regexp_replace("phone", r"\D", "")
    examples = clients.filter(F.col("id") != ANONYMOUS_CLIENT).select(
        "id",
        "owner",
        F.lower(F.trim("city")).alias("city"),
        F.left(digits, F.length(digits) - SUBSCRIBER_DIGITS).alias("area"),
    )
    return _evaluate_and_predict(examples, ("city", "area"))


def _evaluate_and_predict(
    examples: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    is_holdout = F.col("id") % HOLDOUT_MODULUS == 0
    model = BackoffModel.fit(examples.filter(~is_holdout), feature_cols, "owner")
    scoring_df = examples.filter(is_holdout | F.col("owner").isNull())
    return model.predict(scoring_df, "predicted_tenant").select(
        "id", F.col("owner").alias("actual_tenant"), "predicted_tenant", "confidence"
    )
