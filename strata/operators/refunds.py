"""Revenue net of refunds and cancellations.

``refunds_by_order`` finds the order that each refund belongs to, and
``customer_net_revenue`` sets the refunds of each customer and month against its
orders.  Only refunded orders pass through the join; a customer's orders shrink to one
row per month before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.cleaning import month_label, round_money, valid_amount

NET_REVENUE_COMMENT = "Monthly orders, revenue and refunds per customer, each order counted once"
ORDER_REFUNDS_COMMENT = "Refunds and cancellations with the customer and month of the order they belong to"
UNMATCHED_REFUNDS_COMMENT = "Refunds and cancellations that name no current order"


def refunds_by_order(refunds: DataFrame, orders: DataFrame) -> DataFrame:
    """Each valid refund once, with ``customer_id`` and ``order_month`` of its order, and ``has_order``.

    ``orders`` holds one row per order id.  A refund is valid if its amount is above
    zero.  It counts in its order's month, however late it was paid; one without an
    order id, or with an id that no order has, keeps NULLs.
    """
    known = orders.where("order_id is not null").select(
        "order_id", "customer_id", month_label("order_date").alias("order_month"), F.lit(True).alias("has_order")
    )
    valid = refunds.where(valid_amount("amount")).dropDuplicates(["refund_id"])
    return valid.join(known, "order_id", "left").withColumn("has_order", F.coalesce("has_order", F.lit(False)))


def customer_net_revenue(orders: DataFrame, matched: DataFrame) -> DataFrame:
    """Order count, revenue, refunds and their difference per customer and month.

    ``matched`` comes from ``refunds_by_order``.  Orders without a customer or a date
    form groups of their own; a NaN amount makes its group's sums NaN.
    """
    keys = ["customer_id", "order_month"]
    sold = orders.groupBy("customer_id", month_label("order_date").alias("order_month")).agg(
        F.count("order_id").alias("orders"), F.sum("amount").alias("sold"), F.lit(0.0).alias("refunded")
    )
    back = matched.where("has_order").groupBy(*keys).agg(
        F.lit(0).cast("long").alias("orders"), F.lit(0.0).alias("sold"), F.sum("amount").alias("refunded")
    )
    total = sold.unionByName(back).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("orders", "sold", "refunded")])
    return total.select(
        *keys,
        F.col("orders").alias("total_order_count"),
        round_money("sold").alias("total_order_amount"),
        round_money("refunded").alias("refunded_amount"),
        round_money(F.col("sold") - F.col("refunded")).alias("net_amount"),
    )
