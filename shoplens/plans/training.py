"""Train, evaluate, store and apply the category recommenders.

A training run encodes the purchase rows, splits them by a seeded hash,
fits the full-depth random forest and the histogram softmax booster on the
training side, evaluates both on the test side and selects the better one
(ties go to boosting).  A run is written to one folder: the prepared
training rows, both dictionaries, both models, the forest's scores of every
person, the metrics and the test predictions, with a commit marker written
last, so later jobs score and report without retraining.

Persons and their scores are stored in person buckets.  Recommendations for
everyone are made and committed bucket by bucket: each reads only its own
persons, and a stopped job goes on where it stopped.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluation, features, recommend
from ..operators.forest import NearestValueForest, fit_forest
from ..operators.models import BoostingModel
from ..operators.models import train_boosted_trees as fit_booster
from ..session import work_dir
from ..sources import snapshots
from .recommender import encoded, interactions
from .store import person_bucket

KEY = list(features.ROW_KEY)
FOREST, BOOSTING = "random_forest", "boosted_trees"
PREDICTION_COLUMNS = ["model", *KEY, "customer_code", "label", "prediction"]
#: Persons who get their recommendations in one job.
PERSONS_PER_BUCKET = 50_000_000


@dataclass
class TrainingRun:
    path: str
    rows: DataFrame            # encoded purchase rows with is_test
    customers: DataFrame       # customer_code, customer_unique_id, bucket
    categories: DataFrame      # category_code, category
    forest: NearestValueForest
    forest_scores: DataFrame   # customer_unique_id, customer_code, category_code, score, bucket; only scores above 0
    booster: BoostingModel
    metrics: DataFrame         # model, test_rows, accuracy, precision, recall, f1, selected
    predictions: DataFrame     # PREDICTION_COLUMNS

    def selected_model(self):
        chosen = self.metrics.where("selected").first()["model"]
        return self.forest if chosen == FOREST else self.booster

    def of_bucket(self, bucket: int) -> TrainingRun:
        """The same run for the persons of one bucket; only their files are read."""
        own = F.col("bucket") == bucket
        return replace(self, customers=self.customers.where(own), forest_scores=self.forest_scores.where(own))

    def of_persons(self, persons: DataFrame) -> TrainingRun:
        """The same run for the persons whose customer_unique_id is in ``persons``."""
        keep = lambda df: df.join(persons, "customer_unique_id", "left_semi")
        return replace(self, customers=keep(self.customers), forest_scores=keep(self.forest_scores))


def prepare_rows(spark: SparkSession, root: str, path: str, test_size: float, seed: int, buckets: int | None = None):
    """Encode and split the purchase rows and keep them, with both dictionaries, under ``path``."""
    # The four-table join feeds both dictionaries and the encoding: write it once.
    features.known_category(interactions(spark, root)).write.parquet(f"{path}/interactions")
    inter = spark.read.parquet(f"{path}/interactions")
    customers = features.customer_dictionary(inter)
    categories = features.category_dictionary(inter)
    buckets = buckets or max(1, -(-customers.count() // PERSONS_PER_BUCKET))
    _by_bucket(customers.withColumn("bucket", person_bucket(buckets)), f"{path}/customers")
    categories.write.parquet(f"{path}/categories")
    customers = spark.read.parquet(f"{path}/customers")
    categories = spark.read.parquet(f"{path}/categories")
    rows = features.train_test_split(features.encode_interactions(inter, customers, categories), test_size, seed)
    rows.write.parquet(f"{path}/training_rows")
    return spark.read.parquet(f"{path}/training_rows"), customers, categories


def _by_bucket(df: DataFrame, path: str) -> None:
    df.write.partitionBy("bucket").parquet(path)


def _labelled(preds: DataFrame, model: str) -> DataFrame:
    return preds.select(F.lit(model).alias("model"), *KEY, "customer_code",
                        F.col("category_code").alias("label"), F.col("prediction").cast("bigint").alias("prediction"))


def forest_predictions(forest: NearestValueForest, test: DataFrame, n_trees: int | None = None) -> DataFrame:
    return _labelled(forest.predict(test, n_trees), FOREST)


def booster_predictions(booster: BoostingModel, test: DataFrame) -> DataFrame:
    return _labelled(booster.predict(test), BOOSTING)


def metrics_with_selection(predictions: DataFrame) -> DataFrame:
    metrics = evaluation.classification_metrics(predictions)
    best = evaluation.select_best_model(metrics, tie_winner=BOOSTING).select(F.col("model").alias("_best"))
    return (metrics.join(F.broadcast(best), how="left_outer", on=F.col("model") == F.col("_best"))
            .select(*metrics.columns, F.col("_best").isNotNull().alias("selected")))


def run_training(spark: SparkSession, root: str, path: str | None = None, test_size: float = 0.2,
                 seed: int = 42, n_trees: int = 100, n_rounds: int = 100, buckets: int | None = None) -> TrainingRun:
    """Train both models and write the whole run under ``path`` (a fresh folder by default).

    ``buckets`` is the number of person buckets, by default one for every ``PERSONS_PER_BUCKET`` persons.
    """
    if not 0.1 <= test_size <= 0.4 or not 0 <= seed <= 100:
        raise ValueError("test_size must lie in [0.1, 0.4] and seed in [0, 100]")
    if not 50 <= n_trees <= 200 or not 50 <= n_rounds <= 200:
        raise ValueError("n_trees and n_rounds must lie in [50, 200]")
    path = path or work_dir(spark, "training_runs")
    rows, customers, categories = prepare_rows(spark, root, path, test_size, seed, buckets)
    train, test = rows.where(~F.col("is_test")), rows.where(F.col("is_test"))
    num_codes = categories.count()
    forest = fit_forest(train.select("customer_code", "category_code", *KEY), n_trees, seed, row_key=KEY)
    booster = fit_booster(train, n_rounds, seed, num_codes=num_codes)
    forest.save(f"{path}/models/{FOREST}")
    booster.save(f"{path}/models/{BOOSTING}", spark)
    # Test predictions and recommendations share these scores.
    named = customers.withColumn("value", F.col("customer_code").cast("double"))
    _by_bucket(forest.class_scores(customers).join(named, "value").select(
        "customer_unique_id", "customer_code", F.col("label").alias("category_code"), F.col("probability").alias("score"), "bucket"),
        f"{path}/forest_scores")
    scores = spark.read.parquet(f"{path}/forest_scores")
    best = forest.most_probable(scores.select(F.col("customer_code").cast("double").alias("value"),
                                              F.col("category_code").alias("label"), F.col("score").alias("probability")))
    predictions = _labelled(forest.attach_predictions(test, best), FOREST).unionByName(booster_predictions(booster, test))
    predictions.write.parquet(f"{path}/predictions")
    predictions = spark.read.parquet(f"{path}/predictions")
    metrics_with_selection(predictions).write.parquet(f"{path}/metrics")
    snapshots.commit(spark, path, {0: ""}, note=f"test_size={test_size} seed={seed}")
    return load_run(spark, path)


def save_run(run: TrainingRun, path: str) -> TrainingRun:
    """Write a copy of a training run under ``path`` and return it as read back."""
    spark = run.rows.sparkSession
    run.rows.write.parquet(f"{path}/training_rows")
    _by_bucket(run.customers, f"{path}/customers")
    _by_bucket(run.forest_scores, f"{path}/forest_scores")
    run.categories.write.parquet(f"{path}/categories")
    run.forest.save(f"{path}/models/{FOREST}")
    run.booster.save(f"{path}/models/{BOOSTING}", spark)
    run.predictions.write.parquet(f"{path}/predictions")
    run.metrics.write.parquet(f"{path}/metrics")
    snapshots.commit(spark, path, {0: ""}, note=f"copy of {run.path}")
    return load_run(spark, path)


def load_run(spark: SparkSession, path: str) -> TrainingRun:
    """Read back a committed training run."""
    if snapshots.current(spark, path) is None:
        raise FileNotFoundError(f"no committed training run in {path}")
    return TrainingRun(
        path=path,
        rows=spark.read.parquet(f"{path}/training_rows"),
        customers=spark.read.parquet(f"{path}/customers"),
        categories=spark.read.parquet(f"{path}/categories"),
        forest=NearestValueForest.load(spark, f"{path}/models/{FOREST}"),
        forest_scores=spark.read.parquet(f"{path}/forest_scores"),
        booster=BoostingModel.load(f"{path}/models/{BOOSTING}", spark),
        metrics=spark.read.parquet(f"{path}/metrics"),
        predictions=spark.read.parquet(f"{path}/predictions"),
    )


def person_scores(run: TrainingRun) -> DataFrame:
    """Sparse scores (customer_unique_id, category_code, score) of the selected model
    for every person of the dictionary; unlisted categories score 0."""
    if run.selected_model() is run.forest:
        return run.forest_scores.select("customer_unique_id", "category_code", "score")
    return run.booster.attach_scores(run.customers).select("customer_unique_id", F.col("label").alias("category_code"), F.col("probability").alias("score"))


def dense_person_scores(run: TrainingRun) -> DataFrame:
    """Every (person, category code) with the selected model's probability, 0 when unlisted.

    The output has persons x categories rows by definition; only listed scores are moved.
    """
    codes = F.sequence(F.lit(0).cast("bigint"), F.lit(run.categories.count() - 1).cast("bigint"))
    if run.selected_model() is run.booster:
        unlisted = F.array_except(codes, F.lit(run.booster.classes).cast("array<bigint>"))
        rest = run.customers.select("customer_unique_id", F.explode(unlisted).alias("category_code"), F.lit(0.0).alias("score"))
        return person_scores(run).unionByName(rest)
    score = F.struct("category_code", "score")
    everyone = person_scores(run).unionByName(run.customers.select("customer_unique_id"), allowMissingColumns=True)
    listed = everyone.groupBy("customer_unique_id").agg(F.collect_list(F.when(F.col("category_code").isNotNull(), score)).alias("listed"))
    rest = F.transform(F.array_except(codes, "listed.category_code"), lambda code: F.struct(code.alias("category_code"), F.lit(0.0).alias("score")))
    return listed.select("customer_unique_id", F.inline(F.concat("listed", rest)))


def recommendations(run: TrainingRun, k: int = 5) -> DataFrame:
    """Top-k categories per person with name, score, percent label and band."""
    if not 3 <= k <= 10:
        raise ValueError("k must lie between 3 and 10")
    ranked = recommend.rank_sparse_scores(person_scores(run), run.customers, run.categories, k)
    return recommend.label_recommendations(ranked, run.categories)


# ---- jobs taking (spark, root) ---------------------------------------------

def _split_rows(spark: SparkSession, root: str, test_size: float, seed: int):
    rows = features.train_test_split(encoded(spark, root), test_size, seed).checkpoint()
    return rows.where(~F.col("is_test")), rows.where(F.col("is_test"))


def train_random_forest(spark: SparkSession, root: str, n_trees: int = 100, test_size: float = 0.2,
                        seed: int = 42) -> DataFrame:
    train, test = _split_rows(spark, root, test_size, seed)
    forest = fit_forest(train.select("customer_code", "category_code", *KEY), n_trees, seed, row_key=KEY)
    return forest_predictions(forest, test).drop("model")


def train_boosted_trees(spark: SparkSession, root: str, n_rounds: int = 100, test_size: float = 0.2,
                        seed: int = 42) -> DataFrame:
    train, test = _split_rows(spark, root, test_size, seed)
    num_codes = (train.agg(F.max("category_code")).first()[0] or 0) + 1
    return booster_predictions(fit_booster(train, n_rounds, seed, num_codes=num_codes), test).drop("model")


def train_and_compare_models(spark: SparkSession, root: str, test_size: float = 0.2, seed: int = 42,
                             n_trees: int = 100, n_rounds: int = 100) -> DataFrame:
    return run_training(spark, root, None, test_size, seed, n_trees, n_rounds).metrics


def store_training_run(spark: SparkSession, root: str) -> DataFrame:
    run = run_training(spark, root)
    again = load_run(spark, run.path)
    return again.predictions.select("model", *KEY, "label", "prediction")


def _run(spark: SparkSession, root: str, run_path: str | None) -> TrainingRun:
    """A stored run when ``run_path`` is given, else a freshly trained one."""
    return load_run(spark, run_path) if run_path else run_training(spark, root)


def predict_probabilities(spark: SparkSession, root: str, run_path: str | None = None) -> DataFrame:
    return dense_person_scores(_run(spark, root, run_path))


def recommend_all_customers(spark: SparkSession, root: str, k: int = 5, table: str | None = None,
                            run_path: str | None = None) -> DataFrame:
    """Write every eligible person's top-k recommendations to ``table`` and read them back.

    Each person bucket of the training run is written and committed on its
    own.  After a stop, a rerun with the same ``table`` and ``k`` takes up the
    same run and goes on with the buckets still missing, so no person is lost
    or written twice.  Otherwise the stored run at ``run_path`` is used, or a
    new one is trained.
    """
    table, job = table or work_dir(spark, "recommendations"), f"everyone, k={k}, run "
    begun = snapshots.unfinished(spark, table, job + (run_path or ""))
    if begun:
        version, note, buckets, done = begun
        run = load_run(spark, note.removeprefix(job))
    else:
        run = _run(spark, root, run_path)
        version, note, done = snapshots.new_id(), job + run.path, set()
        buckets = run.customers.agg(F.max("bucket")).first()[0] or 0
        buckets += 1
        snapshots.commit(spark, table, {None: ""}, buckets, version, note)
    for bucket in sorted(set(range(buckets)) - done):
        path = snapshots.new_path()
        recommendations(run.of_bucket(bucket), k).write.parquet(snapshots.full_path(table, path))
        snapshots.commit(spark, table, {bucket: path}, buckets, version, note)
    return snapshots.read_current(spark, table).select("customer_unique_id", "rank", "category", "score", "percent", "band")


def compare_trained_models(spark: SparkSession, root: str, run_path: str | None = None) -> DataFrame:
    """Metrics of the trained forest and booster side by side, marking the better model per metric."""
    return evaluation.compare_models(_run(spark, root, run_path).metrics, [FOREST, BOOSTING])


def trained_model_confusion(spark: SparkSession, root: str, n: int = 10, run_path: str | None = None) -> DataFrame:
    """Each trained model's confusion counts over the n most frequent true categories."""
    return evaluation.top_class_confusion(_run(spark, root, run_path).predictions, n, by=["model"])


def model_settings_sweep(spark: SparkSession, root: str, seed: int = 42,
                         sizes=(50, 100, 150, 200), test_sizes=(0.1, 0.2, 0.3, 0.4)) -> DataFrame:
    """Both models over every tree count and test size.

    The first n trees of a forest are the forest of n trees, and the first n
    rounds of boosting are the n-round model, so each test size trains one
    forest and one booster of the largest size and evaluates every prefix.
    """
    purchases = encoded(spark, root).checkpoint()
    results = []
    for test_size in test_sizes:
        rows = features.train_test_split(purchases, test_size, seed).checkpoint(eager=True)
        train, test = rows.where(~F.col("is_test")), rows.where(F.col("is_test"))
        forest = fit_forest(train.select("customer_code", "category_code", *KEY), max(sizes), seed, row_key=KEY)
        best = forest.most_probable(forest.scores_by_size(test, sizes), "trees").checkpoint(eager=True)
        boosters = fit_booster(train, max(sizes), seed, checkpoints=list(sizes))
        for n in sizes:
            forest_preds = _labelled(forest.attach_predictions(test, best.where(F.col("trees") == n).drop("trees")), FOREST)
            preds = forest_preds.unionByName(booster_predictions(boosters[n], test))
            metrics = evaluation.classification_metrics(preds).select(
                "model", F.lit(n).cast("int").alias("n_estimators"),
                F.lit(float(test_size)).alias("test_size"), "test_rows", "accuracy", "precision", "recall", "f1")
            results.append(metrics.checkpoint(eager=True))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def recommendation_hit_rate(spark: SparkSession, root: str, run_path: str | None = None) -> DataFrame:
    """How often a held-out purchase's category is among the first k recommended, for k from 1 to 10.

    The baseline recommends everyone the categories with the most training rows.
    """
    run = _run(spark, root, run_path)
    test = run.rows.where("is_test").select("customer_unique_id", "category_code")
    advised = recommendations(run, 10).select("customer_unique_id", "category_code", F.col("rank").alias("model_rank"))
    sold = run.rows.where("not is_test").groupBy("category_code").agg(F.count(F.lit(1)).alias("sold"))
    most = (run.categories.select("category_code").join(sold, "category_code", "left")
            .orderBy(F.coalesce("sold", F.lit(0)).desc(), "category_code").limit(10))
    place = {row["category_code"]: number for number, row in enumerate(most.collect(), start=1)}
    baseline = F.lit(None).cast("int")
    for code, number in place.items():
        baseline = F.when(F.col("category_code") == code, number).otherwise(baseline)
    # At most 11 x 11 rows: how often each pair of places occurs.
    places = (test.join(advised, ["customer_unique_id", "category_code"], "left")
              .groupBy("model_rank", baseline.alias("baseline_rank")).agg(F.count(F.lit(1)).alias("n")))
    hits = lambda rank: F.coalesce(F.sum(F.when(F.col(rank) <= F.col("k"), F.col("n"))), F.lit(0))
    rates = places.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(10)))).groupBy("k").agg(
        F.sum("n").alias("test_rows"), hits("model_rank").alias("model_hits"), hits("baseline_rank").alias("baseline_hits"))
    return rates.select("*", (F.col("model_hits") / F.col("test_rows")).alias("model_hit_rate"),
                        (F.col("baseline_hits") / F.col("test_rows")).alias("baseline_hit_rate"))
