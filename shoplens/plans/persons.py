"""What a person may buy: scores of a repeatable forest, the single-customer view, and stored recommendations kept current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features, recommend
from ..operators.forest import NearestValueForest, fit_repeatable_forest
from ..session import work_dir
from ..sources import snapshots
from ..sources.catalog import read_table
from . import store
from .recommender import interactions


def _kept_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Purchase rows with a known category, joined once for all steps."""
    return features.known_category(interactions(spark, root)).checkpoint()


def _fit(bought: DataFrame, everyone: DataFrame, categories: DataFrame) -> NearestValueForest:
    """A forest fitted to everyone's training rows."""
    rows = features.train_test_split(features.encode_interactions(bought, everyone, categories))
    return fit_repeatable_forest(rows.where("not is_test"), features.ROW_KEY)


def _scores(forest: NearestValueForest, persons: DataFrame) -> DataFrame:
    """(customer_unique_id, category_code, score) of ``persons``, only scores above 0."""
    named = persons.select("customer_unique_id", F.col("customer_code").cast("double").alias("value"))
    return forest.class_scores(persons).join(named, "value").select(
        "customer_unique_id", F.col("label").alias("category_code"), F.round("probability", 9).alias("score")).where("score > 0")


def forest_class_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every person's category probabilities from a forest whose samples can be repeated anywhere."""
    bought = _kept_interactions(spark, root)
    everyone = features.customer_dictionary(bought)
    return _scores(_fit(bought, everyone, features.category_dictionary(bought)).kept(), everyone)


def customer_recommendation_view(spark: SparkSession, root: str, customers: list[str] | None = None, k: int = 5) -> DataFrame:
    """For each person asked for (default: everyone on record) their most bought and their recommended categories.

    ``section`` is history or recommendation, or no_history (one row of rank 0)
    for persons without purchases and persons not on record.
    """
    if not 3 <= k <= 10:
        raise ValueError("k must lie between 3 and 10")
    if customers is None:
        asked = read_table(spark, root, "shop_customers").select("customer_unique_id").where("customer_unique_id is not null").distinct()
    else:
        asked = spark.createDataFrame([(c,) for c in set(customers)], "customer_unique_id string")
    bought = _kept_interactions(spark, root)
    everyone, categories = features.customer_dictionary(bought), features.category_dictionary(bought)
    persons = everyone.join(asked, "customer_unique_id", "left_semi")
    ranked = recommend.rank_sparse_scores(_scores(_fit(bought, everyone, categories).kept(), persons), persons, categories, k)
    advice = recommend.label_recommendations(ranked, categories).select(
        "customer_unique_id", F.lit("recommendation").alias("section"), "rank", "category", "score", "percent", "band")
    history = recommend.customer_category_history(bought.join(persons, "customer_unique_id", "left_semi")).select(
        "customer_unique_id", F.lit("history").alias("section"), "rank", "category", "items", "share_pct")
    nothing = asked.join(persons, "customer_unique_id", "left_anti").select(
        "customer_unique_id", F.lit("no_history").alias("section"), F.lit(0).alias("rank"))
    view = history.unionByName(advice, allowMissingColumns=True).unionByName(nothing, allowMissingColumns=True)
    return view.select("customer_unique_id", "section", "rank", "category", "items", "share_pct", "score", "percent", "band")


def store_forest_run(bought: DataFrame, path: str) -> None:
    """Fit a forest to these purchases and store it with its dictionaries under ``path``, unless that is done already."""
    spark = bought.sparkSession
    if snapshots.current(spark, path) is not None:
        return
    data = snapshots.new_path()
    part = lambda name: f"{snapshots.full_path(path, data)}/{name}"
    for name, codes in (("customers", features.customer_dictionary(bought)), ("categories", features.category_dictionary(bought))):
        codes.write.parquet(part(name))
    _fit(bought, spark.read.parquet(part("customers")), spark.read.parquet(part("categories"))).save(part("forest"))
    snapshots.commit(spark, path, {0: data}, note="forest run")


def recommend_from_run(spark: SparkSession, path: str, persons: DataFrame | None = None, k: int = 5) -> DataFrame:
    """The k best categories of the run stored at ``path`` for ``persons`` (by default everyone it knows), without training."""
    data = snapshots.current_path(spark, path)
    customers, categories = spark.read.parquet(f"{data}/customers"), spark.read.parquet(f"{data}/categories")
    if persons is not None:
        customers = customers.join(persons, "customer_unique_id", "left_semi")
    scores = _scores(NearestValueForest.load(spark, f"{data}/forest"), customers)
    return recommend.label_recommendations(recommend.rank_sparse_scores(scores, customers, categories, k), categories)


def refresh_recommendations(spark: SparkSession, root: str, since: str = "2018-07-01 00:00:00", persons: list[str] | None = None,
                            k: int = 5, table: str | None = None) -> DataFrame:
    """Keep stored recommendations current after new purchases.

    Run 1 knows the purchases before ``since`` and fills the table.  Run 2
    knows all and rescores ``persons``, by default those who bought at or after
    ``since``, and always anyone not in the table yet; everyone else's rows
    stay.  Both runs are stored below ``table``.  A rerun with the same
    ``table`` goes on after a stop: runs already stored aren't trained again,
    and merging twice changes nothing.
    """
    if not 3 <= k <= 10:
        raise ValueError("k must lie between 3 and 10")
    table = table or work_dir(spark, "refreshed_recommendations")
    bought = _kept_interactions(spark, root)
    fresh = F.col("order_purchase_timestamp") >= F.lit(since).cast("timestamp_ntz")
    numbered = lambda recs, run: recs.withColumn("run", F.lit(run))
    if snapshots.current(spark, table) is None:
        store_forest_run(bought.where(~fresh), f"{table}/runs/1")
        store.write_recommendations(numbered(recommend_from_run(spark, f"{table}/runs/1", k=k), 1), table)
    store_forest_run(bought, f"{table}/runs/2")
    if persons is None:
        asked = bought.where(fresh).select("customer_unique_id")
    else:
        asked = spark.createDataFrame([(p,) for p in persons], "customer_unique_id string")
    stored = store.read_recommendations(spark, table)
    new = bought.select("customer_unique_id").distinct().join(stored, "customer_unique_id", "left_anti")
    rescored = recommend_from_run(spark, f"{table}/runs/2", asked.unionByName(new).distinct(), k)
    store.upsert_recommendations(spark, table, numbered(rescored, 2))
    return store.read_recommendations(spark, table).select("customer_unique_id", "rank", "run", "category", "score", "percent", "band")
