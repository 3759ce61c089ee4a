"""Incremental versions of the headline reports with Structured Streaming.

Each job reads one table as a stream of files (a folder or glob that new
files land in), keeps its state in a checkpoint under ``out`` and publishes
the up-to-date result table under ``out/result`` after every micro-batch.
Running a job again with the same ``out`` resumes from the saved offsets
and state, so no input row is counted twice.

Aggregations keep no watermark: late rows, however late, still count in
their own group.  Their state holds one row per group (months, states,
payment types, scores, categories), which stays small.  Order de-duplication
must remember every order id it has seen; its state lives in the RocksDB
state store so it can grow past memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import month_label
from ..operators.joins import broadcast_if_small
from ..session import work_dir
from ..sources import snapshots
from ..sources.catalog import read_table
from ..sources.schemas import TABLE_SCHEMAS

MONEY = "decimal(38,2)"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_table(spark: SparkSession, source: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the files of one table, oldest first, under its declared schema.

    ``files_per_batch`` can bound the work of one micro-batch; by default each
    takes all files there are.  The result does not depend on it.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def table_source(root: str, name: str) -> str:
    """The files of ``name`` in a catalog folder (``name.parquet`` or
    ``name-*.parquet`` files), as a stream source path.  Jobs also take an
    explicit ``source``, such as a folder that new files land in."""
    return f"{root.rstrip('/')}/{name}*.parquet"


def _run_complete(agg: DataFrame, out: str, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run a complete-mode aggregation to the end of its input, publishing
    ``finish(result)`` as a new snapshot of ``out/result`` after each batch."""
    spark = agg.sparkSession
    result = f"{out}/result"

    def publish(batch: DataFrame, batch_id: int) -> None:
        snapshots.publish(finish(batch), result, note=f"batch {batch_id}")

    query = (agg.writeStream.outputMode("complete")
             .option("checkpointLocation", f"{out}/_checkpoint")
             .foreachBatch(publish)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return snapshots.read_current(spark, result)


def monthly_orders_stream(spark: SparkSession, root: str, out: str | None = None,
                          source: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Orders per purchase month, kept current as order files arrive."""
    out = out or work_dir(spark, "streams/monthly_orders")
    orders = stream_table(spark, source or table_source(root, "shop_orders"), "shop_orders", files_per_batch)
    agg = (orders.groupBy(month_label(F.col("order_purchase_timestamp")).alias("month"))
           .agg(F.count(F.lit(1)).alias("orders")))
    return _run_complete(agg, out, lambda b: b.select("month", "orders")).orderBy(F.asc_nulls_last("month"))


def _rank_states(batch: DataFrame) -> DataFrame:
    w = Window.orderBy(F.desc("orders"), F.asc("customer_state"))
    return batch.select("customer_state", "orders", F.row_number().over(w).alias("rank"))


def orders_by_state_stream(spark: SparkSession, root: str, out: str | None = None,
                           source: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Orders per customer state, kept current as orders arrive; customers are a fixed table."""
    out = out or work_dir(spark, "streams/orders_by_state")
    orders = stream_table(spark, source or table_source(root, "shop_orders"), "shop_orders", files_per_batch)
    customers = read_table(spark, root, "shop_customers").select("customer_id", "customer_state")
    agg = (orders.select("customer_id").join(customers, "customer_id")
           .where(F.col("customer_state").isNotNull())
           .groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders")))
    return _run_complete(agg, out, _rank_states).orderBy("rank")


def payment_summary_stream(spark: SparkSession, root: str, out: str | None = None,
                           source: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Payment totals (exact cents), means and counts per type, kept current."""
    out = out or work_dir(spark, "streams/payment_summary")
    payments = stream_table(spark, source or table_source(root, "order_payments"), "order_payments", files_per_batch)
    agg = (payments.where(F.col("payment_type").isNotNull()).groupBy("payment_type")
           .agg(F.sum(F.col("payment_value").cast(MONEY)).alias("_total"),
                F.avg("payment_value").alias("mean_value"),
                F.count("payment_value").alias("value_count")))

    def finish(b: DataFrame) -> DataFrame:
        return b.select("payment_type",
                        F.coalesce(F.col("_total"), F.lit(0).cast(MONEY)).cast("double").alias("total_value"),
                        "mean_value", "value_count")
    return _run_complete(agg, out, finish).orderBy("payment_type")


def review_score_stream(spark: SparkSession, root: str, out: str | None = None,
                        source: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Reviews per score and the overall mean score, kept current."""
    out = out or work_dir(spark, "streams/review_score")
    reviews = stream_table(spark, source or table_source(root, "order_reviews"), "order_reviews", files_per_batch)
    agg = (reviews.where(F.col("review_score").isNotNull()).groupBy("review_score")
           .agg(F.count(F.lit(1)).alias("reviews"), F.sum("review_score").alias("_sum")))

    def finish(b: DataFrame) -> DataFrame:
        everything = Window.partitionBy()
        return b.select("review_score", "reviews",
                        (F.sum("_sum").over(everything) / F.sum("reviews").over(everything)).alias("mean_score"))
    return _run_complete(agg, out, finish).orderBy("review_score")


def category_sales_stream(spark: SparkSession, root: str, out: str | None = None,
                          source: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Item rows per category display name, kept current as items arrive."""
    out = out or work_dir(spark, "streams/category_sales")
    items = stream_table(spark, source or table_source(root, "order_items"), "order_items", files_per_batch)
    products = read_table(spark, root, "products").select("product_id", "product_category_name")
    names = read_table(spark, root, "category_translation").select(
        "product_category_name", "product_category_name_english")
    display = F.coalesce("product_category_name_english", "product_category_name")
    agg = (items.select("product_id").join(products, "product_id")
           .join(broadcast_if_small(names), "product_category_name", "left")
           .where(display.isNotNull())
           .groupBy(display.alias("category_display")).agg(F.count(F.lit(1)).alias("items")))

    def finish(b: DataFrame) -> DataFrame:
        w = Window.orderBy(F.desc("items"), F.asc("category_display"))
        return b.select("category_display", "items", F.row_number().over(w).alias("rank"))
    return _run_complete(agg, out, finish).orderBy("rank")


def order_dedup_stream(spark: SparkSession, root: str, out: str | None = None,
                       source: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Append each first-seen order to ``out/result``; later copies are dropped."""
    out = out or work_dir(spark, "streams/order_dedup")
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != ROCKSDB:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    orders = stream_table(spark, source or table_source(root, "shop_orders"), "shop_orders", files_per_batch)
    query = (orders.dropDuplicates(["order_id"]).writeStream.outputMode("append")
             .format("parquet").option("path", f"{out}/result")
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(TABLE_SCHEMAS["shop_orders"]).parquet(f"{out}/result")
