"""Recommender features: purchase rows, dense codes, the training table and
seeded splits.

Dense codes are the 0-based position of a value among the sorted distinct
values.  A global ``dense_rank`` would run in one task and ``StringIndexer``
keeps every label on the driver, so codes are assigned by range-partitioning
the distinct values, numbering them inside each partition and adding the
sizes of the partitions before it (one row per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import hash_fraction
from ..session import ensure_checkpoint_dir, range_partition
from .joins import broadcast_if_small

INTERACTION_COLUMNS = ("order_id", "order_item_id", "product_id", "seller_id", "price", "customer_id",
                       "customer_unique_id", "product_category_name", "order_purchase_timestamp")
ENCODED_COLUMNS = ("order_id", "order_item_id", "product_id", "seller_id", "customer_unique_id",
                   "product_category_name", "customer_code", "category_code")
ROW_KEY = ("order_id", "order_item_id", "product_id", "seller_id")


def purchase_interactions(orders: DataFrame, items: DataFrame, products: DataFrame,
                          customers: DataFrame) -> DataFrame:
    """One row per item joined to its order, product and customer (inner joins).

    No status filter and no de-duplication: an item appears once per
    matching order row, so exact copies multiply.
    """
    joined = (items.select("order_id", "order_item_id", "product_id", "seller_id", "price")
              .join(orders.select("order_id", "customer_id", "order_purchase_timestamp"), "order_id")
              .join(products.select("product_id", "product_category_name"), "product_id")
              .join(customers.select("customer_id", "customer_unique_id"), "customer_id"))
    return joined.select(*INTERACTION_COLUMNS)


def known_category(interactions: DataFrame) -> DataFrame:
    return interactions.where(F.col("product_category_name").isNotNull())


def eligible_customers(interactions: DataFrame) -> DataFrame:
    """Distinct persons with at least one purchased item of a known category."""
    return (known_category(interactions).select("customer_unique_id")
            .where(F.col("customer_unique_id").isNotNull()).distinct())


def dense_codes(df: DataFrame, value_col: str, code_col: str, out_value_col: str | None = None,
                partitions: int | None = None) -> DataFrame:
    """Codes 0..m-1 for the distinct non-null values of ``value_col`` in binary order.

    The result does not depend on row order or partitioning.  The range
    partitioned values are checkpointed, because range bounds are sampled
    and must not change if a partition is recomputed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    distinct = df.select(value_col).where(F.col(value_col).isNotNull()).distinct()
    ranged = (range_partition(distinct, [value_col], partitions)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(value_col)) - F.lit(1))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per range partition: a bounded table, numbered in one task.
    offsets = sizes.select("_part", F.coalesce(
        F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    coded = local.join(F.broadcast(offsets), "_part")
    return coded.select((F.col("_offset") + F.col("_local")).cast("bigint").alias(code_col),
                        F.col(value_col).alias(out_value_col or value_col))


def encode_column(df: DataFrame, column: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Add ``out``, the dense code of ``column`` (null for null values), and return the dictionary too."""
    dictionary = dense_codes(df, column, out)
    return df.join(dictionary, column, "left"), dictionary


def category_dictionary(interactions: DataFrame) -> DataFrame:
    """category_code, category: codes of the category names of purchase rows."""
    return dense_codes(known_category(interactions), "product_category_name", "category_code", "category")


def customer_dictionary(interactions: DataFrame) -> DataFrame:
    """customer_code, customer_unique_id: codes of persons with a known-category purchase."""
    return dense_codes(known_category(interactions), "customer_unique_id", "customer_code")


def encode_interactions(interactions: DataFrame, customers_dict: DataFrame | None = None,
                        categories_dict: DataFrame | None = None) -> DataFrame:
    """The training table: known-category purchase rows with person and category codes."""
    rows = known_category(interactions)
    customers_dict = customers_dict if customers_dict is not None else customer_dictionary(interactions)
    categories_dict = categories_dict if categories_dict is not None else category_dictionary(interactions)
    cats = categories_dict.select("category_code", F.col("category").alias("product_category_name"))
    return (rows.join(customers_dict, "customer_unique_id")
            .join(broadcast_if_small(cats), "product_category_name")
            .select(*ENCODED_COLUMNS))


def train_test_split(encoded: DataFrame, test_size: float = 0.2, seed: int = 42,
                     keys: Sequence[str] = ROW_KEY) -> DataFrame:
    """Add ``is_test`` from a seeded MD5 of the row key: no shuffle, same on any partitioning.

    With ``keys=("order_id",)`` all items of one order fall on the same side.
    """
    if not 0.0 < test_size < 1.0:
        raise ValueError("test_size must lie strictly between 0 and 1")
    return encoded.withColumn("is_test", hash_fraction(seed, list(keys)) < F.lit(float(test_size)))


def order_grouped_split(encoded: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    return train_test_split(encoded, test_size, seed, keys=("order_id",))
