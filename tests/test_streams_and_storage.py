"""Streams resume without double counting; loads and merges commit whole tables."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from shoplens.plans import analytics, store
from shoplens.sources import snapshots
from shoplens.sources.catalog import read_table
from shoplens.sources.csv import read_csv_table, write_csv_table
from shoplens.sources.loader import load_catalog, read_loaded
from shoplens.sources.schemas import CATALOG_TABLES, TABLE_SCHEMAS
from shoplens.streaming import jobs


def _split_into_files(spark, root, name, folder, parts=3):
    """Copy one table into ``parts`` files in ``folder``, the way files would arrive."""
    df = read_table(spark, root, name)
    for i in range(parts):
        piece = df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i)
        piece.coalesce(1).write.parquet(f"{folder}/part{i}")
        src = [f for f in os.listdir(f"{folder}/part{i}") if f.endswith(".parquet")][0]
        shutil.move(f"{folder}/part{i}/{src}", f"{folder}/{name}-{i}.parquet")
        shutil.rmtree(f"{folder}/part{i}")


def test_monthly_stream_resumes_without_double_counting(spark, root, tmp_path):
    staged, source = str(tmp_path / "staged"), str(tmp_path / "src")
    os.makedirs(staged)
    os.makedirs(source)
    _split_into_files(spark, root, "shop_orders", staged)
    for i in range(2):
        shutil.copy(f"{staged}/shop_orders-{i}.parquet", source)
    out = str(tmp_path / "out")
    # One file per micro-batch; the third file arrives after the first run stopped.
    partial = jobs.monthly_orders_stream(spark, root, out, source=source, files_per_batch=1).collect()
    shutil.copy(f"{staged}/shop_orders-2.parquet", source)
    resumed = jobs.monthly_orders_stream(spark, root, out, source=source, files_per_batch=1).collect()
    again = jobs.monthly_orders_stream(spark, root, out, source=source, files_per_batch=1).collect()
    batch = analytics.monthly_orders(spark, root).collect()
    assert sum(r["orders"] for r in partial) < sum(r["orders"] for r in batch)
    assert sorted(map(repr, resumed)) == sorted(map(repr, batch)) == sorted(map(repr, again))
    assert spark.read.json(f"{out}/result/_log").count() == 3


def test_dedup_stream_keeps_one_row_per_order(spark, root, tmp_path):
    out = str(tmp_path / "dedup")
    rows = jobs.order_dedup_stream(spark, root, out)
    again = jobs.order_dedup_stream(spark, root, out)
    orders = read_table(spark, root, "shop_orders")
    assert rows.count() == again.count() == orders.select("order_id").distinct().count()
    assert rows.exceptAll(orders.distinct()).count() == 0


def test_state_stream_matches_batch(spark, odd_root, tmp_path):
    got = jobs.orders_by_state_stream(spark, odd_root, str(tmp_path / "s")).collect()
    want = analytics.orders_by_state(spark, odd_root).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]


def test_load_catalog_commits_whole_catalog(spark, odd_root, tmp_path):
    out = str(tmp_path / "catalog")
    report = {r["table_name"]: r["row_count"] for r in load_catalog(spark, odd_root, out).collect()}
    assert set(report) == set(CATALOG_TABLES)
    for name in CATALOG_TABLES:
        assert read_loaded(spark, out, name).count() == report[name] == read_table(spark, odd_root, name).count()


def test_load_catalog_failure_commits_nothing(spark, root, tmp_path):
    broken = str(tmp_path / "broken")
    os.makedirs(broken)
    for name in CATALOG_TABLES[:3]:
        shutil.copy(os.path.join(root, f"{name}.parquet"), broken)
    out = str(tmp_path / "catalog")
    with pytest.raises(Exception):
        load_catalog(spark, broken, out, wait_seconds=0.01)
    assert snapshots.current(spark, out) is None


def test_csv_round_trip_keeps_text(spark, tmp_path):
    # Made-up review text: quotes, commas, CR/LF breaks, emoji, blank and token-like values.
    rows = [("r1", "o1", 5, "", 'He said "great", twice\r\nthen left 😀', None, None),
            ("r2", "o2", None, None, "NA", None, None),
            ("r3", "o3", 1, "  ", "line1\nline2", None, None)]
    schema = TABLE_SCHEMAS["order_reviews"]
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "reviews.csv")
    write_csv_table(df, path)
    back = read_csv_table(spark, path, schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_recommendation_store_merge(spark, tmp_path):
    cols = "customer_unique_id string, rank int, category_code long, category string, score double, " \
           "percent string, band string"
    table = str(tmp_path / "recs")
    people = [f"p{i}" for i in range(40)]
    stored = spark.createDataFrame([(p, 1, 0, "x", 0.9, "90.00%", "high") for p in people], cols)
    store.write_recommendations(stored, table, buckets=8)
    before = snapshots.current(spark, table)
    batch = spark.createDataFrame([("p3", 1, 1, "y", 0.6, "60.00%", "high"),
                                   ("new", 1, 1, "y", 0.4, "40.00%", "medium")], cols)
    store.upsert_recommendations(spark, table, batch)
    after = snapshots.current(spark, table)
    store.upsert_recommendations(spark, table, batch)
    again = store.read_recommendations(spark, table)
    rows = {r["customer_unique_id"]: r["category"] for r in again.collect()}
    assert len(rows) == 41 and again.count() == 41
    assert rows["p3"] == "y" and rows["new"] == "y" and rows["p4"] == "x"
    touched = [b for b in range(8) if before[b] != after[b]]
    assert 1 <= len(touched) <= 2  # only the buckets of p3 and new were rewritten


def test_infer_csv_schema_keeps_zip_codes_as_text(spark, tmp_path):
    from shoplens.sources.csv import infer_csv_schema
    path = tmp_path / "t.csv"
    # Made-up rows: a zip code with a leading zero, numbers, a timestamp and an NA token.
    path.write_text("zip,n,x,ts,t\n01234,1,1.5,2017-01-02 03:04:05,a\n99999,NA,2,2017-02-03 00:00:00,b\n")
    schema = infer_csv_schema(spark, str(path))
    assert [f.dataType.simpleString() for f in schema.fields] == ["string", "bigint", "double", "timestamp_ntz",
                                                                  "string"]


def test_load_catalog_from_csv_equals_parquet(spark, odd_root, tmp_path):
    csv_root = str(tmp_path / "csv")
    for name in CATALOG_TABLES:
        write_csv_table(read_table(spark, odd_root, name), f"{csv_root}/{name}.csv")
    from_csv, from_parquet = str(tmp_path / "a"), str(tmp_path / "b")
    load_catalog(spark, csv_root, from_csv, fmt="csv")
    load_catalog(spark, odd_root, from_parquet)
    for name in CATALOG_TABLES:
        a, b = read_loaded(spark, from_csv, name), read_loaded(spark, from_parquet, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


@pytest.mark.parametrize("pass_run", [True, False])
def test_recommendations_resume_after_a_stop(spark, root, tmp_path, monkeypatch, pass_run):
    from shoplens.plans import training
    run = training.run_training(spark, root, str(tmp_path / "run"), buckets=8)
    table = str(tmp_path / "recs")
    # Stop after three of eight buckets: readers see no complete version yet.
    commit = snapshots.commit

    def stop_at_fourth(spark, table, paths, *args, **kwargs):
        if 3 in paths:
            raise InterruptedError
        commit(spark, table, paths, *args, **kwargs)

    monkeypatch.setattr(snapshots, "commit", stop_at_fourth)
    with pytest.raises(InterruptedError):
        training.recommend_all_customers(spark, root, table=table, run_path=run.path)
    monkeypatch.undo()
    assert snapshots.current(spark, table) is None
    first = snapshots.log(spark, table).where("part is not null").collect()
    # The table knows which run it was being filled from.
    monkeypatch.setattr(training, "run_training", None)
    done = training.recommend_all_customers(spark, root, table=table, run_path=run.path if pass_run else None)
    log = snapshots.log(spark, table).where("part is not null").collect()
    assert len(first) == 3 and len(log) == 8 and len({r["version"] for r in log}) == 1
    per_person = done.groupBy("customer_unique_id", "rank").count()
    assert per_person.where("count > 1").count() == 0
    assert done.select("customer_unique_id").distinct().count() == run.customers.count()
    # A batch as recommend_categories gives it can be merged into the stored table.
    one = training.recommendations(run, 5).where("rank <= 2").limit(2)
    store.upsert_recommendations(spark, table, one)
    assert store.read_recommendations(spark, table).columns == one.columns


def test_every_bucket_reads_only_its_own_scores(spark, root, tmp_path):
    """All buckets together read each score once, whatever their number, and give the same result."""
    from shoplens.plans import training
    results = []
    for buckets in (1, 8):
        run = training.run_training(spark, root, str(tmp_path / f"run-{buckets}"), buckets=buckets)
        own = [run.of_bucket(b).forest_scores for b in range(buckets)]
        assert sum(df.count() for df in own) == run.forest_scores.count()
        assert all("PartitionFilters: [isnotnull(bucket" in df._jdf.queryExecution().toString() for df in own)
        results.append(sorted(map(tuple, training.recommendations(run).collect())))
    assert results[0] == results[1]


def test_review_stream_counts_reviews_arriving_later(spark, root, tmp_path):
    staged, source = str(tmp_path / "staged"), str(tmp_path / "src")
    os.makedirs(staged)
    os.makedirs(source)
    _split_into_files(spark, root, "order_reviews", staged, parts=2)
    shutil.copy(f"{staged}/order_reviews-0.parquet", source)
    out = str(tmp_path / "out")
    first = jobs.review_score_stream(spark, root, out, source=source).collect()
    shutil.copy(f"{staged}/order_reviews-1.parquet", source)
    final = jobs.review_score_stream(spark, root, out, source=source).collect()
    reviews = read_table(spark, root, "order_reviews")
    want = {r[0]: r[1] for r in reviews.where("review_score is not null").groupBy("review_score").count().collect()}
    assert sum(r["reviews"] for r in first) < sum(want.values())
    assert {r["review_score"]: r["reviews"] for r in final} == want
    mean = reviews.agg(F.avg("review_score")).first()[0]
    assert all(abs(r["mean_score"] - mean) < 1e-9 for r in final)


def test_merging_computes_the_batch_once(spark, tmp_path):
    from shoplens.plans import store
    rows = spark.range(40).selectExpr("cast(id as string) as customer_unique_id", "1 as rank")
    store.write_recommendations(rows, str(tmp_path / "table"), buckets=3)
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    store.upsert_recommendations(spark, str(tmp_path / "table"), rows.limit(10).mapInArrow(counted, rows.schema))
    assert store.read_recommendations(spark, str(tmp_path / "table")).count() == 40
    assert seen.value == 10
