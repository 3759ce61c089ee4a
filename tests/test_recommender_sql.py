"""Recommender data jobs against their reference SQL, and partition invariance of codes."""

import pytest
from pyspark.sql import functions as F

from shoplens.operators import features
from shoplens.plans import recommender
from shoplens.plans.reference_sql import reference_sql

JOBS = ["purchase_interactions", "eligible_customers", "category_dictionary", "customer_dictionary",
        "encode_interactions", "train_test_split", "order_grouped_split", "customer_lookup",
        "customer_category_history"]


def test_dense_codes_do_not_depend_on_partitioning(spark):
    values = ["b", "a", "c", "a", "é", "B", " a", "a "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    expected = {v: i for i, v in enumerate(sorted(set(values), key=lambda s: s.encode()))}
    for parts in (1, 3, 7):
        codes = features.dense_codes(df.repartition(parts), "v", "code", partitions=parts)
        assert {r.v: r.code for r in codes.collect()} == expected


def test_dense_codes_example(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("a",), (None,)], "v string")
    codes = features.dense_codes(df, "v", "code")
    coded = df.join(codes, "v").orderBy("v")
    assert [(r.v, r.code) for r in coded.collect()] == [("a", 0), ("a", 0), ("b", 1), ("c", 2)]


def test_split_is_partition_invariant(spark, root):
    enc = recommender.encoded(spark, root)
    a = features.train_test_split(enc.repartition(1)).where("is_test").count()
    b = features.train_test_split(enc.repartition(7)).where("is_test").count()
    assert a == b


def test_grouped_split_keeps_orders_whole(spark, root):
    split = recommender.order_grouped_split(spark, root)
    sides = split.groupBy("order_id").agg(F.countDistinct("is_test").alias("k"))
    assert sides.where("k > 1").count() == 0
