"""Recommendation outputs: per-person top-k categories from scores, purchase
history, customer lookup and merging fresh recommendations into a stored
table.

Scores are rows of ``(customer_unique_id, category_code, score)``.  Ranking
is a window partitioned by person, whose groups hold at most one row per
category, so no group grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import confidence_band, percent_label
from .features import known_category
from .joins import broadcast_if_small

RECOMMENDATION_COLUMNS = ("customer_unique_id", "rank", "category_code", "category", "score", "percent", "band")


def rank_scores(scores: DataFrame, k: int = 5) -> DataFrame:
    """Each person's k best codes by score descending, ties to the lower code."""
    w = Window.partitionBy("customer_unique_id").orderBy(F.desc("score"), F.asc("category_code"))
    return (scores.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k))


def label_recommendations(ranked: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Attach category names, percent labels and confidence bands; unknown codes drop out."""
    names = broadcast_if_small(dictionary.select("category_code", "category"))
    return ranked.join(names, "category_code").select(
        "customer_unique_id", "rank", "category_code", "category",
        F.col("score").cast("double").alias("score"),
        percent_label(F.col("score")).alias("percent"), confidence_band(F.col("score")).alias("band"))


def recommend_categories(scores: DataFrame, dictionary: DataFrame, k: int = 5) -> DataFrame:
    """The k most probable categories per person with rank, score, percent and band.

    Bought categories and zero scores are kept.
    """
    if not 3 <= k <= 10:
        raise ValueError("k must lie between 3 and 10")
    return label_recommendations(rank_scores(scores, k), dictionary)


def customer_lookup(customers: DataFrame, customers_dict: DataFrame) -> DataFrame:
    """Every person on record, whether they have a code, and the code."""
    persons = (customers.select("customer_unique_id")
               .where(F.col("customer_unique_id").isNotNull()).distinct())
    return persons.join(customers_dict, "customer_unique_id", "left").select(
        "customer_unique_id", F.col("customer_code").isNotNull().alias("found"), "customer_code")


def customer_category_history(interactions: DataFrame, n: int = 10) -> DataFrame:
    """Each person's n most bought categories with counts and shares of those n."""
    counted = (known_category(interactions)
               .groupBy("customer_unique_id", F.col("product_category_name").alias("category"))
               .agg(F.count(F.lit(1)).alias("items")))
    w = Window.partitionBy("customer_unique_id").orderBy(F.desc("items"), F.asc("category"))
    kept = counted.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    total = F.sum("items").over(Window.partitionBy("customer_unique_id"))
    return kept.select("customer_unique_id", "rank", "category", "items",
                       F.bround(F.col("items") * F.lit(100.0) / total, 2).alias("share_pct"))


def merge_recommendations(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Replace the rows of every person present in ``batch``; keep everyone else's.

    Applying the same batch twice gives the same table.
    """
    rescored = batch.select("customer_unique_id").distinct()
    kept = stored.join(rescored, "customer_unique_id", "left_anti")
    return kept.unionByName(batch.select(*stored.columns))


def rank_sparse_scores(sparse: DataFrame, persons: DataFrame, dictionary: DataFrame, k: int = 5) -> DataFrame:
    """Top-k per person from scores listed only where positive; every other
    category of ``dictionary`` scores 0.

    A person with fewer than k positive scores is filled with zero-score
    categories in ascending code order.  Only the k lowest codes can be
    needed for that, so each person gains at most k candidate rows instead
    of one row per category.
    """
    lowest = [r[0] for r in dictionary.select("category_code").orderBy("category_code").limit(k).collect()]
    listed = sparse.where(F.col("score") > 0).select("customer_unique_id", "category_code", "score")
    if lowest:
        fill = persons.select("customer_unique_id", F.explode(F.array(*[F.lit(c).cast("bigint") for c in lowest])).alias("category_code"), F.lit(0.0).alias("score"))
        # Where a code has a score, that counts.  Rows move once, by person.
        listed = (listed.unionByName(fill).repartition("customer_unique_id")
                  .groupBy("customer_unique_id", "category_code").agg(F.max("score").alias("score")))
    return rank_scores(listed, k)
