"""Jobs on how, where and what persons buy, and what they say about it: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import behaviour, places, sales
from ..session import work_dir
from ..sources import snapshots
from ..sources.catalog import read_catalog, read_table
from .recommender import interactions
from .sales import SOURCES


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Every buyer with their grades for recency, frequency and revenue."""
    return behaviour.customer_segments(*read_catalog(spark, root, ("shop_orders", "shop_customers", "order_items")).values())


def sales_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Persons, orders and revenue per city, whatever its spelling."""
    return places.sales_by_city(*read_catalog(spark, root, ("shop_orders", "shop_customers", "order_items")).values())


def delivery_by_distance(spark: SparkSession, root: str) -> DataFrame:
    """Freight and delivery time by how far an item travels."""
    checked = sales.checked_sales(read_catalog(spark, root, SOURCES), ["customer_zip_code", "seller_zip_code"])
    return places.delivery_by_distance(checked.where("size(reasons) = 0"), read_table(spark, root, "geolocation"))


def review_terms(spark: SparkSession, root: str) -> DataFrame:
    """Which words and phrases go with good and bad reviews."""
    return behaviour.review_terms(read_table(spark, root, "order_reviews"))


def recommend_products(spark: SparkSession, root: str, k: int = 5, table: str | None = None) -> DataFrame:
    """Write every buyer's k recommended products, with category, to ``table`` and read them back."""
    table = table or work_dir(spark, "product_recommendations")
    categories = read_table(spark, root, "products").select("product_id", "product_category_name")
    advice = behaviour.recommend_products(interactions(spark, root), k).join(categories, "product_id", "left")
    snapshots.publish(advice.selectExpr("customer_unique_id", "rank", "product_id", "product_category_name as category", "score", "buyers"), table)
    return snapshots.read_current(spark, table)
