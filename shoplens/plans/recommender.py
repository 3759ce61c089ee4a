"""Recommender data jobs: purchase rows, dictionaries, the encoded training
table, splits, lookups and purchase histories.  Each takes ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import features, recommend
from ..sources.catalog import read_catalog, read_table


def interactions(spark: SparkSession, root: str) -> DataFrame:
    t = read_catalog(spark, root, ("shop_orders", "order_items", "products", "shop_customers"))
    return features.purchase_interactions(t["shop_orders"], t["order_items"], t["products"], t["shop_customers"])


def purchase_interactions(spark: SparkSession, root: str) -> DataFrame:
    return interactions(spark, root)


def eligible_customers(spark: SparkSession, root: str) -> DataFrame:
    return features.eligible_customers(interactions(spark, root))


def category_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return features.category_dictionary(interactions(spark, root))


def customer_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return features.customer_dictionary(interactions(spark, root))


def encoded(spark: SparkSession, root: str) -> DataFrame:
    """The training table; the joined purchase rows are kept once for both dictionaries and the encoding."""
    return features.encode_interactions(features.known_category(interactions(spark, root)).checkpoint())


def encode_interactions(spark: SparkSession, root: str) -> DataFrame:
    return encoded(spark, root)


def train_test_split(spark: SparkSession, root: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    return features.train_test_split(encoded(spark, root), test_size, seed)


def order_grouped_split(spark: SparkSession, root: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    return features.order_grouped_split(encoded(spark, root), test_size, seed)


def customer_lookup(spark: SparkSession, root: str) -> DataFrame:
    customers = read_table(spark, root, "shop_customers")
    return recommend.customer_lookup(customers, features.customer_dictionary(interactions(spark, root)))


def customer_category_history(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return recommend.customer_category_history(interactions(spark, root), n)
