from collections import Counter

import pytest
from corpora import documents, prose
from pyspark.sql import functions as F

from shoplens.llm import mixing, queries


def test_targets_stop_at_the_limit(spark):
    sources = spark.createDataFrame([("a", 100, 5.0), ("b", 1000, 2.0), (None, 900, 1.0)], "source string, source_size long, weight double")
    got = {r.source: r.target for r in mixing.source_targets(sources, 1.5, 2.0).collect()}
    # 3000 words: a stops at 200, and 2800 would give b 1867 and the last 933.
    assert got == {"a": 200.0, "b": pytest.approx(2800 * 2 / 3), None: pytest.approx(2800 / 3)}


def plain_moment(asked, schedule, steps=200_000):
    """Add up the schedule in small steps until the share is reached."""
    lines = len(schedule) - 1
    weights = []
    for i in range(steps):
        k, rest = divmod((i + 0.5) / steps * lines, 1)
        weights.append(schedule[int(k)] * (1 - rest) + schedule[int(k) + 1] * rest)
    total, done = sum(weights), 0.0
    for i, w in enumerate(weights):
        if done >= asked * total:
            return i / steps
        done += w
    return 1.0


@pytest.mark.parametrize("schedule", [[1.0, 1.0], [0.0, 1.0], [2.0, 1.0, 0.0], [1.0, 0.0, 0.0, 3.0]])
def test_moment_inverts_the_schedule(spark, schedule):
    asked = [0.0, 0.1, 0.26, 0.5, 0.9, 0.999]
    rows = spark.createDataFrame([(a, schedule) for a in asked], "asked double, schedule array<double>")
    got = [r[0] for r in rows.select(mixing.moment(F.col("asked"), F.col("schedule"))).collect()]
    assert got == pytest.approx([plain_moment(a, schedule) for a in asked], abs=1e-3)


def test_weights_are_relative_to_the_other_sources(spark):
    docs = documents(spark, [(i, prose(i, 20 + i % 9), "en", "abb"[i % 3]) for i in range(3000)])
    weights = spark.createDataFrame([("a", 1.0, [3.0, 1.0]), ("b", 1.0, [1.0, 1.0])], "source string, weight double, schedule array<double>")
    rows = sorted((r for r in mixing.mix(docs, weights, share=0.6).collect() if r.position is not None), key=lambda r: r.position)
    total, read, by_part = sum(r.size for r in rows), 0, [Counter() for _ in range(10)]
    for r in rows:
        assert r.position == pytest.approx(read / total, abs=0.01)  # words are read at an even pace
        by_part[int(r.position * 10)][r.source] += r.size
        read += r.size
    # a's weight falls from 2.9 to 1.1 between the middles of the first and the last tenth, b's stays.
    first, last = (part["a"] / part["b"] for part in (by_part[0], by_part[-1]))
    assert first / last == pytest.approx(2.9 / 1.1, rel=0.1)


@pytest.mark.parametrize("schedules", [[[1.0, 0.0, 0.0], [1.0, 1.0]], [[0.0, 1.0], [0.0, 0.0, 1.0]]])
def test_schedules_that_leave_too_little_time(spark, schedules):
    sources = spark.createDataFrame([("a", 900, schedules[0]), ("b", 100, schedules[1])], "source string, source_taken long, schedule array<double>")
    for r in mixing.in_relation(sources).collect():
        assert all(0 <= w < float("inf") for w in r.schedule) and sum(r.schedule) > 0


def test_mix_comes_near_targets(spark):
    docs = documents(spark, [(i, prose(i, 20 + i % 60), "en", "abcde"[min(i % 9, 4)]) for i in range(600)])
    plan = mixing.mix(docs, queries.source_weights(docs)).cache()
    rows = plan.collect()
    assert Counter(r.copy for r in rows)[0] == 600
    for source in "abcde":
        own = [r for r in rows if r.source == source and r.position is not None]
        taken = sum(r.size for r in own)
        assert taken == sum(r.taken for r in rows if r.source == source and r.copy == 0)
        assert abs(taken - own[0].target) <= 40
        by_copy = [sorted(r.position for r in own if r.copy == k) for k in (0, 1)]
        assert not by_copy[1] or by_copy[0][-1] <= by_copy[1][0]  # read through before it repeats
    again = mixing.mix(docs.repartition(7), queries.source_weights(docs)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    early = {s: sum(r.position < 0.5 for r in rows if r.source == s and r.position is not None) for s in "ac"}
    assert early["a"] > sum(r.source == "a" and r.position is not None for r in rows) / 2 > 0
    assert early["c"] < sum(r.source == "c" and r.position is not None for r in rows) / 2


def test_odd_documents(odd_docs, odd_rows, no_docs):
    plan = mixing.mix(odd_docs, queries.source_weights(odd_docs)).cache()
    first = plan.where("copy = 0").collect()
    assert Counter(r.doc_id for r in first) == Counter(r[0] for r in odd_rows)
    assert all(r.taken in (0, r.size, 2 * r.size) for r in first)
    assert all(r.size == 0 and r.taken == 0 for r in first if r.doc_id in (4, 5, 6, 7))
    ordered = mixing.in_training_order(odd_docs, plan)
    assert ordered.columns == odd_docs.columns
    times = Counter((r.doc_id, r.text) for r in ordered.collect())
    assert times[8, odd_rows[7][1]] == next(r.taken // r.size for r in first if r.doc_id == 8)
    assert mixing.mix(no_docs, queries.source_weights(no_docs)).isEmpty()
