"""Marketplace analytics: headline counts, orders over time and by state,
category sales and prices, payments, reviews, deliveries and key checks.

Inputs are catalog DataFrames (see ``sources.schemas``).  Every operator
projects the columns it needs first, aggregates before it joins wherever
the result allows, and ranks only aggregated rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import month_label, pct
from .joins import broadcast_if_small
from .profile import rank_all, top_k
from .quantiles import box_statistics, exact_quantiles

MONEY = "decimal(38,2)"


def _rows(df: DataFrame, alias: str):
    return df.agg(F.count(F.lit(1)).alias(alias))


def overview_kpis(orders: DataFrame, customers: DataFrame, products: DataFrame,
                  sellers: DataFrame) -> DataFrame:
    """One row: order rows, distinct persons, product rows and seller rows."""
    persons = customers.select("customer_unique_id").where(F.col("customer_unique_id").isNotNull())
    distinct_persons = persons.distinct().agg(F.count(F.lit(1))).scalar()
    return _rows(orders, "orders").select(
        "orders", distinct_persons.alias("customers"),
        _rows(products, "n").scalar().alias("products"), _rows(sellers, "n").scalar().alias("sellers"))


def monthly_orders(orders: DataFrame) -> DataFrame:
    """Orders per purchase month (yyyy-MM); a null purchase time forms a null month, listed last."""
    return (orders.groupBy(month_label(F.col("order_purchase_timestamp")).alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"))
            .orderBy(F.asc_nulls_last("month")))


def orders_by_state(orders: DataFrame, customers: DataFrame, n: int | None = None) -> DataFrame:
    """Orders per customer state, most first; ``n`` keeps ranks 1..n."""
    matched = orders.select("customer_id").join(
        customers.select("customer_id", "customer_state"), "customer_id")
    counted = (matched.where(F.col("customer_state").isNotNull())
               .groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders")))
    order = [F.desc("orders"), F.asc("customer_state")]
    return top_k(counted, order, n) if n else rank_all(counted, order)


def translate_categories(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Items of known products with their category, English name and display name."""
    names = translation.select("product_category_name", "product_category_name_english")
    with_category = items.join(products.select("product_id", "product_category_name"), "product_id")
    joined = with_category.join(broadcast_if_small(names), "product_category_name", "left")
    return joined.select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
        "product_category_name", "product_category_name_english",
        F.coalesce("product_category_name_english", "product_category_name").alias("category_display"))


def product_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """(product_id, category_display) for products with a category."""
    names = translation.select("product_category_name", "product_category_name_english")
    named = products.select("product_id", "product_category_name").join(
        broadcast_if_small(names), "product_category_name", "left")
    display = F.coalesce("product_category_name_english", "product_category_name")
    return named.where(display.isNotNull()).select("product_id", display.alias("category_display"))


def category_price_counts(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """(category_display, price, n): item rows per category and price.

    Items are counted per (product, price) before the join, so the join sees
    one row per product and price instead of one per item, and a product
    sold everywhere is one row like any other.
    """
    per_product = items.groupBy("product_id", "price").agg(F.count(F.lit(1)).alias("n"))
    return (per_product.join(product_categories(products, translation), "product_id")
            .groupBy("category_display", "price").agg(F.sum("n").alias("n")))


def top_categories(items: DataFrame, products: DataFrame, translation: DataFrame, n: int = 15) -> DataFrame:
    """The n categories with the most item rows (items counted per product before the join)."""
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    counted = (per_product.join(product_categories(products, translation), "product_id")
               .groupBy("category_display").agg(F.sum("_n").alias("items")))
    return top_k(counted, [F.desc("items"), F.asc("category_display")], n)


def _category_means(prices: DataFrame) -> DataFrame:
    return (prices.groupBy("category_display")
            .agg(F.sum("n").alias("items"),
                 (F.sum(F.col("price") * F.col("n")) / F.sum("n")).alias("mean_price"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price")))


def dearest_categories(prices: DataFrame, n: int = 10) -> DataFrame:
    """The n categories with the highest mean price, ranked, from (category_display, price, n)."""
    return top_k(_category_means(prices), [F.desc("mean_price"), F.asc("category_display")], n)


def category_price_stats(items: DataFrame, products: DataFrame, translation: DataFrame,
                         n: int = 10) -> DataFrame:
    """Mean, exact median, min and max price of the n categories with the highest mean.

    The median is computed only for the kept categories.
    """
    prices = category_price_counts(items, products, translation).checkpoint()  # read for the means and the medians
    top = dearest_categories(prices, n)
    kept = prices.join(F.broadcast(top.select("category_display")), "category_display", "left_semi")
    medians = exact_quantiles(kept, "price", {"median_price": 0.5}, ["category_display"], weight="n")
    return (top.join(medians.drop("n"), "category_display", "left")
            .select("category_display", "items", "mean_price", "median_price", "min_price",
                    "max_price", "rank")
            .orderBy("rank"))


def category_price_distribution(items: DataFrame, products: DataFrame, translation: DataFrame,
                                n: int = 10) -> DataFrame:
    """Box statistics of price for each of the n categories with the highest mean price."""
    prices = category_price_counts(items, products, translation).checkpoint()  # read for the means and the boxes
    top = dearest_categories(prices, n).select("category_display")
    kept = prices.join(F.broadcast(top), "category_display", "left_semi")
    return box_statistics(kept.select("category_display", F.col("price").cast("double").alias("price"), "n"),
                          "price", ["category_display"], weight="n").select(
        "category_display", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def payment_mix(payments: DataFrame) -> DataFrame:
    """Payment rows per type and each type's share of all typed payments."""
    counted = (payments.where(F.col("payment_type").isNotNull())
               .groupBy("payment_type").agg(F.count(F.lit(1)).alias("payments")))
    total = counted.agg(F.sum("payments")).scalar()
    return (counted.select("payment_type", "payments", pct(F.col("payments"), total).alias("share_pct"))
            .orderBy(F.desc("payments"), F.asc("payment_type")))


def payment_summary(payments: DataFrame) -> DataFrame:
    """Total (exact cents), mean and count of payment values per type, in type order."""
    return (payments.where(F.col("payment_type").isNotNull())
            .groupBy("payment_type")
            .agg(F.coalesce(F.sum(F.col("payment_value").cast(MONEY)), F.lit(0).cast(MONEY))
                 .cast("double").alias("total_value"),
                 F.avg("payment_value").alias("mean_value"),
                 F.count("payment_value").alias("value_count"))
            .orderBy("payment_type"))


def installment_distribution(payments: DataFrame, n: int = 10) -> DataFrame:
    """The n most frequent installment counts above zero."""
    counted = (payments.where(F.col("payment_installments") > 0)
               .groupBy("payment_installments").agg(F.count(F.lit(1)).alias("payments")))
    return top_k(counted, [F.desc("payments"), F.asc("payment_installments")], n)


def review_score_distribution(reviews: DataFrame) -> DataFrame:
    """Review rows per non-null score, ascending."""
    return (reviews.where(F.col("review_score").isNotNull())
            .groupBy("review_score").agg(F.count(F.lit(1)).alias("reviews"))
            .orderBy("review_score"))


def review_summary(reviews: DataFrame) -> DataFrame:
    """Mean of the non-null scores and the number of review rows."""
    return reviews.agg(F.avg("review_score").alias("mean_score"), F.count(F.lit(1)).alias("reviews"))


def delivery_days(orders: DataFrame) -> DataFrame:
    """Distinct orders with both timestamps and their delivery time in days (may be negative)."""
    cols = ["order_id", "customer_id", "order_purchase_timestamp", "order_delivered_timestamp"]
    delivered = (orders.select(*cols)
                 .where(F.col("order_purchase_timestamp").isNotNull()
                        & F.col("order_delivered_timestamp").isNotNull())
                 .distinct())
    micros = F.expr("timestampdiff(MICROSECOND, order_purchase_timestamp, order_delivered_timestamp)")
    return delivered.select("order_id", "customer_id",
                            (micros.cast("double") / F.lit(1e6) / F.lit(86400.0)).alias("days"))


def delivery_time_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders, mean and median delivery days per customer state."""
    days = delivery_days(orders).join(customers.select("customer_id", "customer_state"), "customer_id")
    days = days.where(F.col("customer_state").isNotNull())
    stats = days.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.avg("days").alias("mean_days"))
    medians = exact_quantiles(days, "days", {"median_days": 0.5}, ["customer_state"]).drop("n")
    return stats.join(medians, "customer_state", "left").orderBy("customer_state")


def top_selling_products(items: DataFrame, products: DataFrame, translation: DataFrame,
                         n: int = 10) -> DataFrame:
    """The n products with the most item rows, with revenue and display category.

    Items are aggregated per product first; only the n winners are joined to
    the product and translation tables.
    """
    counted = items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(F.col("price").cast(MONEY)).alias("_revenue"))
    top = top_k(counted, [F.desc("items"), F.desc("_revenue"), F.asc("product_id")], n)
    names = translation.select("product_category_name", "product_category_name_english")
    named = (top.join(products.select("product_id", "product_category_name"), "product_id", "left")
             .join(broadcast_if_small(names), "product_category_name", "left"))
    return named.select(
        "product_id",
        F.coalesce("product_category_name_english", "product_category_name").alias("category_display"),
        "items", F.col("_revenue").cast("double").alias("revenue"), "rank").orderBy("rank")


def _repeats(name: str, df: DataFrame) -> DataFrame:
    """Rows minus distinct rows, from one grouped count of whole rows."""
    return df.groupBy(*df.columns).agg(F.expr("count(*) as copies")).selectExpr(
        f"'{name}' as check", "coalesce(sum(copies), 0) - count(*) as bad_rows", "coalesce(sum(copies), 0) as total_rows")


def _dangling(key: str, parent: DataFrame, children: Mapping[str, DataFrame]) -> DataFrame:
    """For each child table: rows whose key is null or matches no parent row, and all rows.

    Parent and children are counted in one grouping by key, without a join.
    Counting starts before the shuffle, so a key with very many rows moves as
    one row per task.
    """
    rows = parent.where(F.col(key).isNotNull()).selectExpr(key, "-1 as child")
    for number, child in enumerate(children.values()):
        rows = rows.unionAll(child.selectExpr(key, f"{number} as child"))
    counts = [f"count_if(child = {number}) as rows_{number}" for number in range(len(children))]
    per_key = rows.groupBy(key).agg(*map(F.expr, ["count_if(child = -1) > 0 as found", *counts]))
    checks = ", ".join(f"named_struct('check', '{name}', 'bad_rows', coalesce(sum(if(found, 0, rows_{number})), 0), "
                       f"'total_rows', coalesce(sum(rows_{number}), 0))" for number, name in enumerate(children))
    return per_key.agg(F.expr(f"array({checks}) as checks")).selectExpr("inline(checks)")


def _category_gaps(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products without a category, and with one that has no translation."""
    names = translation.selectExpr("product_category_name", "true as translated").distinct()
    gaps = products.groupBy("product_category_name").agg(F.expr("count(*) as rows")).join(names, "product_category_name", "left")
    check = lambda name, bad: (f"named_struct('check', '{name}', 'bad_rows', coalesce(sum(if({bad}, rows, 0)), 0), "
                               "'total_rows', coalesce(sum(rows), 0))")
    return gaps.agg(F.expr("array(" + check("products_null_category", "product_category_name is null") + ", " + check(
        "products_untranslated", "product_category_name is not null and translated is null") + ") as checks")).selectExpr("inline(checks)")


def catalog_key_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Twelve data-quality checks: repeated rows, dangling references and category gaps."""
    orders, items = tables["shop_orders"], tables["order_items"]
    payments, reviews = tables["order_payments"], tables["order_reviews"]
    checks = [
        _repeats("orders_repeated_rows", orders),
        _repeats("items_repeated_rows", items),
        _repeats("payments_repeated_rows", payments),
        _repeats("reviews_repeated_rows", reviews),
        _dangling("customer_id", tables["shop_customers"], {"orders_without_customer": orders}),
        _dangling("order_id", orders, {"items_without_order": items, "payments_without_order": payments, "reviews_without_order": reviews}),
        _dangling("product_id", tables["products"], {"items_without_product": items}),
        _dangling("seller_id", tables["sellers"], {"items_without_seller": items}),
        _category_gaps(tables["products"], tables["category_translation"]),
    ]
    return reduce(DataFrame.unionByName, checks)
