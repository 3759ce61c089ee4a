"""Hand-worked cases for the operators, including ties, nulls and empty input."""

import math

import pytest
from pyspark.sql import functions as F

from shoplens.operators import commerce, evaluation, profile, recommend
from shoplens.operators.quantiles import exact_quantiles
from shoplens.sources.loader import normalize_strings


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    row = profile.describe_numeric(df).first()
    assert (row["q1"], row["median"], row["q3"]) == (1.75, 2.5, 3.25)
    assert row["count"] == 4 and row["stddev"] == pytest.approx(1.2909944487358056)


def test_quartiles_skip_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (3.0,)], "x double")
    row = profile.describe_numeric(df).first()
    assert row["count"] == 2 and row["median"] == 2.0


def test_describe_numeric_column_without_values(spark):
    df = spark.createDataFrame([(None, "a")], "x double, s string")
    row = profile.describe_numeric(df).first()
    assert row["count"] == 0 and row["mean"] is None and row["q1"] is None


def test_quantiles_split_one_hot_group_over_partitions(spark):
    rows = [("hot", float(i % 97)) for i in range(5000)] + [("cold", 1.0), ("cold", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r["g"]: r for r in exact_quantiles(df, "v", {"m": 0.5, "p9": 0.9}, ["g"]).collect()}
    values = sorted(v for g, v in rows if g == "hot")
    pos = 0.9 * (len(values) - 1)
    lo = math.floor(pos)
    expected = values[lo] + (pos - lo) * (values[lo + 1] - values[lo])
    assert got["hot"]["p9"] == pytest.approx(expected)
    assert got["cold"]["m"] == 2.0 and got["cold"]["n"] == 2


def test_null_profile_of_empty_table_is_empty(spark):
    df = spark.createDataFrame([], "a string, b double")
    assert profile.null_profile(df).count() == 0


def test_null_profile_counts_nan_not_tokens(spark):
    df = spark.createDataFrame([("NA", float("nan")), ("", 1.0), (None, None)], "a string, b double")
    got = {r["column_name"]: (r["null_count"], r["null_pct"]) for r in profile.null_profile(df).collect()}
    assert got == {"b": (2, 66.67), "a": (1, 33.33)}


def test_histogram_bins(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "x double")
    got = [(r["bin"], r["count"]) for r in profile.value_histogram(df, "x", 2).collect()]
    assert got == [(1, 1), (2, 2)]
    flat = spark.createDataFrame([(7.0,), (7.0,)], "x double")
    assert [(r["bin"], r["count"]) for r in profile.value_histogram(flat, "x", 5).collect()] == [(1, 2)]


def test_box_stats_example(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 100)], "x double")
    r = profile.box_stats(df, "x").first()
    assert (r["q1"], r["median"], r["q3"]) == (2.0, 3.0, 4.0)
    assert (r["lower_whisker"], r["upper_whisker"], r["outliers"]) == (1.0, 4.0, 1)


def test_top_values_ties_by_value(spark):
    df = spark.createDataFrame([(v,) for v in "bbaac"], "v string")
    assert [(r["value"], r["count"], r["rank"]) for r in profile.top_values(df, "v", 1).collect()] == [("a", 2, 1)]


def test_describe_categorical_byte_exact(spark):
    # Made-up spellings of one city: composed and decomposed accents, case and spaces.
    values = ["São", "São", "sao", "São ", "São", None]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    r = profile.describe_categorical(df).first()
    assert (r["count"], r["distinct_count"], r["top_value"], r["top_count"]) == (5, 4, "São", 2)


def test_payment_summary_all_null_type(spark):
    df = spark.createDataFrame([("o1", 1, "voucher", 1, None), ("o2", 1, "card", 2, 10.1), ("o3", 1, "card", 1, 0.2)],
                               "order_id string, payment_sequential long, payment_type string, "
                               "payment_installments long, payment_value double")
    got = {r["payment_type"]: tuple(r)[1:] for r in commerce.payment_summary(df).collect()}
    assert got["voucher"] == (0.0, None, 0)
    assert got["card"][0] == 10.3 and got["card"][2] == 2


def test_installments_skip_zero(spark):
    df = spark.createDataFrame([(v,) for v in (0, 0, 0, 1, 1, 12)], "payment_installments long")
    got = [(r[0], r[1]) for r in commerce.installment_distribution(df, 10).collect()]
    assert got == [(1, 2), (12, 1)]


def test_monthly_orders_null_month_and_gap(spark):
    import datetime as dt
    df = spark.createDataFrame([(dt.datetime(2017, 1, 5),), (dt.datetime(2017, 3, 1),), (None,)],
                               "order_purchase_timestamp timestamp_ntz")
    got = [(r["month"], r["orders"]) for r in commerce.monthly_orders(df).collect()]
    assert got == [("2017-01", 1), ("2017-03", 1), (None, 1)]


def test_translate_categories_fallbacks(spark):
    items = spark.createDataFrame([("o", 1, p, "s", 1.0, 0.0) for p in ("p1", "p2", "p3", "p4")],
                                  "order_id string, order_item_id long, product_id string, seller_id string, "
                                  "price double, freight_value double")
    products = spark.createDataFrame([("p1", "a"), ("p2", "b"), ("p3", None)],
                                     "product_id string, product_category_name string")
    names = spark.createDataFrame([("a", "A")], "product_category_name string, product_category_name_english string")
    got = {r["product_id"]: r["category_display"]
           for r in commerce.translate_categories(items, products, names).collect()}
    assert got == {"p1": "A", "p2": "b", "p3": None}


METRICS_LABELS = [0, 0, 0, 0, 1, 1, 2]
METRICS_PREDS = [0, 0, 0, 1, 1, 3, 1]


def _preds(spark):
    return spark.createDataFrame([("m", a, b) for a, b in zip(METRICS_LABELS, METRICS_PREDS)],
                                 "model string, label long, prediction long")


def test_classification_metrics_example(spark):
    r = evaluation.classification_metrics(_preds(spark)).first()
    assert r["accuracy"] == pytest.approx(4 / 7) and r["recall"] == pytest.approx(4 / 7)
    assert r["precision"] == pytest.approx(2 / 3) and r["f1"] == pytest.approx(0.604082, abs=1e-6)


def test_classification_metrics_agree_with_mllib(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    preds = _preds(spark)
    ours = evaluation.classification_metrics(preds).first()
    data = preds.select(F.col("label").cast("double").alias("label"),
                        F.col("prediction").cast("double").alias("prediction"))
    for metric, name in (("accuracy", "accuracy"), ("weightedPrecision", "precision"),
                         ("weightedRecall", "recall"), ("f1", "f1")):
        assert MulticlassClassificationEvaluator(metricName=metric).evaluate(data) == pytest.approx(ours[name])


def test_dense_confusion_example(spark):
    cells = {(r["label"], r["prediction"]): r["n"] for r in evaluation.dense_confusion(_preds(spark)).collect()}
    assert len(cells) == 16 and sum(cells.values()) == 7
    assert all(cells[(3, p)] == 0 for p in range(4))


def test_top_class_confusion_example(spark):
    got = {(r["label"], r["prediction"]): r["n_rows"]
           for r in evaluation.top_class_confusion(_preds(spark), 2).collect()}
    assert got == {(0, 0): 3, (0, 1): 1, (1, 1): 1}


def test_select_best_model_tie_goes_to_named_model(spark):
    m = spark.createDataFrame([("forest", 0.5, 0.5, 0.5, 0.5), ("boost", 0.5, 0.5, 0.5, 0.5)],
                              "model string, accuracy double, precision double, recall double, f1 double")
    assert evaluation.select_best_model(m, "boost").first()["model"] == "boost"


def test_recommend_bands_and_zero_scores(spark):
    scores = spark.createDataFrame([("p", c, s) for c, s in enumerate((0.5, 0.3, 0.2, 0.0))],
                                   "customer_unique_id string, category_code long, score double")
    names = spark.createDataFrame([(c, f"c{c}") for c in range(4)], "category_code long, category string")
    got = recommend.recommend_categories(scores, names, 5).orderBy("rank").collect()
    assert [r["band"] for r in got] == ["medium", "low", "low", "low"]
    assert [r["percent"] for r in got] == ["50.00%", "30.00%", "20.00%", "0.00%"]


def test_rank_sparse_scores_fills_lowest_zero_codes(spark):
    sparse = spark.createDataFrame([("p", 2, 1.0)], "customer_unique_id string, category_code long, score double")
    persons = spark.createDataFrame([("p",), ("q",)], "customer_unique_id string")
    names = spark.createDataFrame([(c, f"c{c}") for c in range(6)], "category_code long, category string")
    got = recommend.rank_sparse_scores(sparse, persons, names, 3).orderBy("customer_unique_id", "rank").collect()
    assert [(r[0], r["category_code"], r["score"]) for r in got] == [
        ("p", 2, 1.0), ("p", 0, 0.0), ("p", 1, 0.0), ("q", 0, 0.0), ("q", 1, 0.0), ("q", 2, 0.0)]


def test_customer_lookup_unknown_person(spark):
    customers = spark.createDataFrame([("known",), ("unknown",)], "customer_unique_id string")
    codes = spark.createDataFrame([(0, "known")], "customer_code long, customer_unique_id string")
    got = {r[0]: (r[1], r[2]) for r in recommend.customer_lookup(customers, codes).collect()}
    assert got == {"known": (True, 0), "unknown": (False, None)}


def test_merge_recommendations_is_idempotent(spark):
    cols = "customer_unique_id string, rank int, category_code long, category string, score double, " \
           "percent string, band string"
    stored = spark.createDataFrame([("a", 1, 0, "x", 0.9, "90.00%", "high"), ("b", 1, 1, "y", 0.4, "40.00%", "medium"),
                                    ("b", 2, 0, "x", 0.1, "10.00%", "low")], cols)
    batch = spark.createDataFrame([("b", 1, 0, "x", 1.0, "100.00%", "high")], cols)
    once = recommend.merge_recommendations(stored, batch)
    twice = recommend.merge_recommendations(once, batch)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert sorted(r["customer_unique_id"] for r in once.collect()) == ["a", "b"]


def test_normalize_strings_tokens(spark):
    df = spark.createDataFrame([("b",), ("",), ("NA",), ("a",), (" NA",), ("-1.#QNAN",)], "t string")
    assert [r[0] for r in normalize_strings(df).collect()] == ["b", None, None, "a", " NA", None]
    assert [r[0] for r in normalize_strings(df, "nan").collect()] == ["b", "nan", "nan", "a", " NA", "nan"]


def test_top_k_is_partition_invariant(spark, root):
    from shoplens.sources.catalog import read_table
    customers = read_table(spark, root, "shop_customers")
    one = profile.top_values(customers.repartition(1), "customer_city", 20).collect()
    seven = profile.top_values(customers.repartition(7), "customer_city", 20).collect()
    assert [tuple(r) for r in one] == [tuple(r) for r in seven]


def test_category_history_shares_add_up(spark, root):
    from shoplens.plans import recommender
    hist = recommender.customer_category_history(spark, root)
    sums = hist.groupBy("customer_unique_id").agg(F.sum("share_pct").alias("s"), F.max("rank").alias("k"))
    assert sums.where((F.abs(F.col("s") - 100) > 0.06) | (F.col("k") > 10)).count() == 0


def test_profiles_of_an_empty_table(spark):
    df = spark.createDataFrame([], "a string, x double, n long")
    assert [(r["column_name"], r["count"], r["q1"]) for r in profile.describe_numeric(df).collect()] == [
        ("x", 0, None), ("n", 0, None)]
    assert [(r["column_name"], r["count"], r["top_value"]) for r in profile.describe_categorical(df).collect()] == [
        ("a", 0, None)]
    assert profile.value_histogram(df, "x").count() == 0
    assert [(r["n"], r["median"], r["outliers"]) for r in profile.box_stats(df, "x").collect()] == [(0, None, 0)]
    shape = profile.table_shape(df, "t").first()
    assert (shape["row_count"], shape["column_count"], shape["null_cells"]) == (0, 3, 0)
    prof = profile.profile_table(df).collect()
    assert [r["null_pct"] for r in prof] == [None, None, None] and [r["row_count"] for r in prof] == [0, 0, 0]


def test_top_class_confusion_per_model(spark):
    rows = [("a", l, p) for l, p in zip(METRICS_LABELS, METRICS_PREDS)] + [("b", 0, 0), ("b", 1, 0)]
    preds = spark.createDataFrame(rows, "model string, label long, prediction long")
    got = {(r["model"], r["label"], r["prediction"]): r["n_rows"]
           for r in evaluation.top_class_confusion(preds, 2, by=["model"]).collect()}
    assert got == {("a", 0, 0): 3, ("a", 0, 1): 1, ("a", 1, 1): 1, ("b", 0, 0): 1, ("b", 1, 0): 1}


def test_exact_quantiles_skip_nan(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", float("nan")), ("a", 3.0), ("a", None)], "g string, v double")
    r = exact_quantiles(df, "v", {"m": 0.5}, ["g"]).first()
    assert (r["n"], r["m"]) == (2, 2.0)


def test_top_values_of_a_number_column_ties_in_number_order(spark):
    df = spark.createDataFrame([(v,) for v in (10, 9, 10, 9, 3)], "v long")
    got = [tuple(r) for r in profile.top_values(df, "v", 5).collect()]
    assert got == [("9", 2, 1), ("10", 2, 2), ("3", 1, 3)]


def test_encode_column_example(spark):
    from shoplens.operators.features import encode_column
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("a",), (None,)], "v string")
    coded, dictionary = encode_column(df, "v", "code")
    assert sorted((r.v or "", r.code if r.code is not None else -1) for r in coded.collect()) == [
        ("", -1), ("a", 0), ("a", 0), ("b", 1), ("c", 2)]
    assert dictionary.count() == 3
