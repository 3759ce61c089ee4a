"""Jobs go on where they stopped, with what has arrived since."""

import os
import shutil

import pytest

from shoplens.sources import snapshots
from shoplens.sources.catalog import read_table
from shoplens.streaming import jobs

STREAMS = {"monthly_orders_stream": "shop_orders", "orders_by_state_stream": "shop_orders", "order_dedup_stream": "shop_orders",
           "payment_summary_stream": "order_payments", "review_score_stream": "order_reviews", "category_sales_stream": "order_items"}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_takes_a_file_that_arrives_after_a_stop(spark, root, tmp_path, name):
    job, table = getattr(jobs, name), STREAMS[name]
    source, begunr = tmp_path / "source", tmp_path / "begunr"
    read_table(spark, root, table).repartition(2).write.parquet(str(source))
    files = sorted(source.glob("*.parquet"))
    assert len(files) == 2
    os.makedirs(begunr)
    shutil.move(files[1], begunr)
    first = job(spark, root, str(tmp_path / "out"), source=str(source)).collect()
    shutil.copy(begunr / files[1].name, source)
    resumed = job(spark, root, str(tmp_path / "out"), source=str(source)).collect()
    at_once = job(spark, root, str(tmp_path / "whole"), source=str(source)).collect()
    plain = lambda rows: sorted(str([round(v, 6) if isinstance(v, float) else v for v in r]) for r in rows)
    if name == "order_dedup_stream":  # of copies that differ in no column either may stay
        assert len(resumed) == len(at_once) > len(first)
    assert plain(resumed) == plain(at_once) != plain(first)


def test_the_version_completed_last_is_current(spark, tmp_path):
    """A version begun before a merge and finished after it replaces the merge."""
    table = str(tmp_path / "table")

    def part(value):
        path = snapshots.new_path()
        spark.createDataFrame([(value,)], "x int").write.parquet(snapshots.full_path(table, path))
        return path

    assert snapshots.current(spark, table) is None and snapshots.unfinished(spark, table, "all") is None
    begun = snapshots.new_id()
    snapshots.commit(spark, table, {None: ""}, 2, begun, "all")
    assert snapshots.unfinished(spark, table, "all") == (begun, "all", 2, set())
    snapshots.commit(spark, table, {0: part(1)}, 2, begun, "all")
    assert snapshots.current(spark, table) is None
    snapshots.commit(spark, table, {0: part(7), 1: part(8)}, 2, note="merge")
    assert {r.x for r in snapshots.read_current(spark, table).collect()} == {7, 8}
    assert snapshots.unfinished(spark, table, "all") == (begun, "all", 2, {0})
    snapshots.commit(spark, table, {1: part(2)}, 2, begun, "all")
    assert {r.x for r in snapshots.read_current(spark, table).collect()} == {1, 2}
    assert snapshots.unfinished(spark, table, "all") is None
