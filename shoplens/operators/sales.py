"""The processed sales table, and what is computed from it and from orders over time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import month_label
from .commerce import MONEY
from .joins import broadcast_if_small

SALES_COLUMNS = ("order_id", "order_item_id", "order_status", "order_purchase_timestamp", "order_delivered_timestamp",
                 "customer_unique_id", "customer_state", "product_id", "category_display", "seller_id", "seller_state",
                 "price", "freight_value", "delivery_days", "review_score")


def checked_sales(tables: Mapping[str, DataFrame], more: Sequence[str] = ()) -> DataFrame:
    """Every sold item with its order, customer, product, seller and reviews, and ``reasons``.

    ``reasons`` lists what the catalog doesn't know of the item: order,
    customer (of a known order), product, seller.  Exact copies of a row count
    once.  ``review_score`` is the mean over the order's reviews.  ``more`` may
    name customer_zip_code and seller_zip_code.
    """
    known = lambda name: F.lit(True).alias(f"_{name}")
    orders = tables["shop_orders"].distinct().select("*", known("order"))
    customers = tables["shop_customers"].select("customer_id", "customer_unique_id", "customer_state", "customer_zip_code", known("customer"))
    names = broadcast_if_small(tables["category_translation"].select("product_category_name", "product_category_name_english"))
    products = tables["products"].select("product_id", "product_category_name", known("product"))
    sellers = tables["sellers"].select("seller_id", "seller_state", "seller_zip_code", known("seller"))
    reviews = tables["order_reviews"].distinct().groupBy("order_id").agg(F.avg("review_score").alias("review_score"))
    days = F.expr("timestampdiff(MICROSECOND, order_purchase_timestamp, order_delivered_timestamp)") / F.lit(86_400e6)
    reason = lambda name, applies=F.lit(True): F.when(F.col(f"_{name}").isNull() & applies, F.lit(f"unknown {name}"))
    return (tables["order_items"].distinct()
            .join(orders, "order_id", "left").join(customers, "customer_id", "left")
            .join(products, "product_id", "left").join(names, "product_category_name", "left")
            .join(sellers, "seller_id", "left").join(reviews, "order_id", "left")
            .withColumn("category_display", F.coalesce("product_category_name_english", "product_category_name"))
            .withColumn("delivery_days", days)
            .withColumn("reasons", F.array_compact(F.array(
                reason("order"), reason("customer", F.col("_order").isNotNull()), reason("product"), reason("seller"))))
            .select(*SALES_COLUMNS, *more, "reasons"))


def dashboard_metrics(sales: DataFrame) -> DataFrame:
    """Orders, items, revenue, delivery time and review score by month, state and category, totals included.

    Each order counts once per group: sales are first reduced to one row per
    order, and to one per order and category for the levels that name a category.
    """
    named = sales.select("order_id", month_label(F.col("order_purchase_timestamp")).alias("month"), F.col("customer_state").alias("state"),
                         F.col("category_display").alias("category"), "delivery_days", "review_score", F.col("price").cast(MONEY).alias("price"))
    order = ["order_id", "month", "state", "delivery_days", "review_score"]
    by_category = named.groupBy(*order, "category").agg(F.count("*").alias("items"), F.sum("price").alias("revenue"))
    by_order = by_category.groupBy(*order).agg(F.sum("items").alias("items"), F.sum("revenue").alias("revenue"))

    def levels(rows: DataFrame, always: list[str]) -> DataFrame:
        sets = [[*extra, *always] for extra in ([], ["month"], ["state"], ["month", "state"])]
        columns = ["month", "state", *always]
        there = F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in columns])
        return (rows.groupingSets([[F.col(c) for c in s] for s in sets], *columns)
                .agg(there.alias("level"), F.count("*").alias("orders"), F.sum("items").alias("items"),
                     F.sum("revenue").cast("double").alias("revenue"), F.avg("delivery_days").alias("mean_delivery_days"),
                     F.avg("review_score").alias("mean_review_score"))
                .withColumn("category", F.col("category") if always else F.lit(None).cast("string")))

    both = levels(by_order, []).unionByName(levels(by_category, ["category"])).where("orders > 0")
    return both.select(F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"), "month", "state", "category",
                       "orders", "items", "revenue", "mean_delivery_days", "mean_review_score")


def satisfaction_factors(sales: DataFrame, reviews: DataFrame) -> DataFrame:
    """Number and mean score of the reviews linked to each delivery time (whole days), order status, seller and product."""
    factors = {"delivery_days": F.floor("delivery_days").cast("bigint"), "order_status": F.col("order_status"),
               "seller": F.col("seller_id"), "product": F.col("product_id")}
    pairs = F.array(*[F.struct(F.lit(n).alias("factor"), v.cast("string").alias("value")) for n, v in factors.items()])
    links = sales.select("order_id", F.explode(pairs).alias("of")).select("order_id", "of.*").where("value is not null").distinct()
    scores = reviews.distinct().where("review_score is not null").select("order_id", "review_score")
    # Scores are added up per order first, so a review is not repeated for each of an order's links.
    scores = scores.groupBy("order_id").agg(F.count("*").alias("n"), F.sum("review_score").alias("total"))
    return links.join(scores, "order_id").groupBy("factor", "value").agg(
        F.sum("n").alias("reviews"), (F.sum("total") / F.sum("n")).alias("mean_score"))


def repeat_purchase_cohorts(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Of the persons who first bought in a month: how many buy in each later month, and for how much."""
    paid = items.distinct().groupBy("order_id").agg(F.sum(F.col("price").cast(MONEY)).alias("paid"))
    month = F.year("order_purchase_timestamp") * 12 + F.month("order_purchase_timestamp")
    bought = (orders.distinct().where("order_purchase_timestamp is not null")
              .join(customers.select("customer_id", "customer_unique_id"), "customer_id").join(paid, "order_id", "left")
              .withColumn("first", F.min("order_purchase_timestamp").over(Window.partitionBy("customer_unique_id")))
              .withColumn("months_later", month - F.year("first") * 12 - F.month("first")))
    # One row per person and month, then one per cohort and month.
    persons = bought.groupBy("customer_unique_id", month_label(F.col("first")).alias("cohort_month"), "months_later").agg(
        F.count("*").alias("orders"), F.sum("paid").alias("paid"))
    active = persons.groupBy("cohort_month", "months_later").agg(
        F.count("*").alias("active_persons"), F.sum("orders").alias("orders"), F.coalesce(F.sum("paid"), F.lit(0)).cast("double").alias("revenue"))
    # Everyone buys in their first month.
    everyone = F.max(F.when(F.col("months_later") == 0, F.col("active_persons"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_persons", everyone).select(
        "cohort_month", "months_later", "cohort_persons", "active_persons",
        (F.col("active_persons") / F.col("cohort_persons")).alias("active_share"), "orders", "revenue")


def categories_bought_together(interactions: DataFrame) -> DataFrame:
    """For every two categories that some person bought both of: confidence and lift.

    Persons with the same set of categories are counted before pairs are made.
    """
    sets = (interactions.where("product_category_name is not null").groupBy("customer_unique_id")
            .agg(F.array_sort(F.collect_set("product_category_name")).alias("bought"))
            .groupBy("bought").agg(F.count("*").alias("persons")).checkpoint())
    one = sets.select(F.explode("bought").alias("category"), "bought", "persons")
    single = one.groupBy("category").agg(F.sum("persons").alias("persons_category"))
    both = (one.select("category", F.explode("bought").alias("other_category"), "persons").where("category <> other_category")
            .groupBy("category", "other_category").agg(F.sum("persons").alias("persons_both")))
    total = sets.agg(F.sum("persons")).first()[0] or 0
    other = single.select(F.col("category").alias("other_category"), F.col("persons_category").alias("persons_other"))
    confidence = F.col("persons_both") / F.col("persons_category")
    return both.join(single, "category").join(other, "other_category").select(
        "category", "other_category", "persons_both", "persons_category", confidence.alias("confidence"),
        (confidence * F.lit(float(total)) / F.col("persons_other")).alias("lift"))
