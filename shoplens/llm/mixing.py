"""Mixing sources to target weights over the course of a training run.

Every source has a schedule: its relative weight at evenly spaced moments of
the run, with straight lines between them.  At every moment the weights of all
sources are put in relation to each other, so that the run reads words at an
even pace.  The integral of such a schedule, scaled to the words taken of the
source, says how many of them the run has asked for at any moment.  Documents of a source stand in a random but fixed order; the running
total of their words, put through the inverse of that integral, gives each copy
its position in the run (0 to 1).  Sorting by position gives the training order.

Running totals are taken in slices of each source, so a source with a third of
all documents is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import staged, text_hash

#: Slices of a source whose running totals are taken apart.
SLICES = 256

#: The fewest steps in which schedules are put in relation to each other.
STEPS = 60


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the columns of ``sources`` (one row per source, null included) to ``rows``."""
    sources = sources.withColumnRenamed("source", "of")
    return rows.join(sources, F.col("source").eqNullSafe(F.col("of"))).drop("of")


def running_total(rows: DataFrame, value: str, order: list, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same source that come before.

    ``slice`` numbers the slices of a source in order, and ``order`` is the
    order within a slice.
    """
    before = Window.partitionBy("source", "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("source", "slice").agg(F.sum(value).alias("slice_sum"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col("source").alias("of"), F.col("slice").alias("part"),
                         F.coalesce(F.sum("slice_sum").over(earlier), F.lit(0)).alias("start"))
    inside = rows.withColumn(name, F.coalesce(F.sum(value).over(before), F.lit(0)))
    joined = inside.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part")))
    return joined.withColumn(name, F.col(name) + F.col("start")).drop("of", "part", "start")


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to (source, source_size, weight).

    Targets are in proportion to the weights and add up to ``share`` times all
    sizes; where one would exceed ``most`` times its source's size it stops
    there, and the excess goes to the others by weight.  Only sums leave the
    executors.
    """
    level, full = None, F.lit(False)
    limit = F.col("source_size") * most
    while True:
        total, held, open_weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if not total or not open_weight:
            return sources.withColumn("target", limit if total else F.lit(0.0))
        new = (min(share, most) * total - held) / open_weight
        if level is not None and new <= level:
            return sources.withColumn("target", F.least(limit, F.col("weight") * level))
        level, full = new, F.col("weight") * new >= limit


def weight_at(schedule: Column, when: Column) -> Column:
    """The weight of a schedule at a moment (0 to 1) of the run."""
    place = when * (F.size(schedule) - 1)
    k = F.least(F.floor(place).cast("int"), F.size(schedule) - 2)
    return F.get(schedule, k) + (F.get(schedule, k + 1) - F.get(schedule, k)) * (place - k)


def in_relation(sources: DataFrame) -> DataFrame:
    """Divide each ``schedule`` of (source, source_taken, schedule) by what all sources ask for at the same moment.

    A source's share of the run then follows its weight relative to the others,
    while its words still add up to ``source_taken``.  As the one changes the
    other, this is repeated until it settles.  Where schedules leave a source
    too little time for its words, the words count.  Only sums leave the
    executors.
    """
    total, longest = sources.agg(F.sum("source_taken"), F.max(F.size("schedule"))).first()
    if not total:
        return sources
    steps = -(-STEPS // (longest - 1)) * (longest - 1)
    finer = F.transform(F.sequence(F.lit(0), F.lit(steps)), lambda k: weight_at(F.col("schedule"), k / steps))
    sources = staged(sources.withColumn("schedule", finer), "mixing")
    area = (F.aggregate("schedule", F.lit(0.0), lambda a, b: a + b) - (F.get("schedule", F.lit(0)) + F.get("schedule", F.lit(steps))) / 2) / steps
    pace, before = [1.0] * (steps + 1), None
    while True:
        divisors = F.array(*map(F.lit, pace))
        even = sources.withColumn("schedule", F.transform("schedule", lambda weight, k: weight / F.get(divisors, k)))
        asked = even.select(F.posexplode("schedule").alias("k", "weight"), (F.col("source_taken") / area / total).alias("scale"))
        now = dict(map(tuple, asked.groupBy("k").agg(F.sum(F.col("weight") * F.col("scale"))).collect()))
        if before and max(abs(now[k] - before[k]) for k in now) < 1e-3:
            return even
        pace, before = [p * (now[k] or 1.0) for k, p in enumerate(pace)], now


def running_areas(schedule: Column) -> Column:
    """The integral of a schedule up to each of its moments, in steps."""
    area = lambda k: (F.get(schedule, k) + F.get(schedule, k + 1)) / 2
    return F.aggregate(F.sequence(F.lit(0), F.size(schedule) - 2), F.array(F.lit(0.0)),
                       lambda areas, k: F.concat(areas, F.array(F.element_at(areas, -1) + area(k))))


def moment(asked: Column, schedule: Column, areas: Column | None = None) -> Column:
    """When a run has asked for the share ``asked`` (0 to 1) of a source's words: the inverse of the schedule's integral.

    ``areas`` are the schedule's :func:`running_areas`, if they are known.
    """
    areas = running_areas(schedule) if areas is None else areas
    steps = F.size(schedule) - 1
    wanted = asked * F.element_at(areas, -1)
    k = F.least(F.size(F.filter(areas, lambda area: area <= wanted)), steps) - 1
    rest = wanted - F.get(areas, k)
    first, slope = F.get(schedule, k), F.get(schedule, k + 1) - F.get(schedule, k)
    root = F.sqrt(F.greatest(F.lit(0.0), first * first + 2 * slope * rest))
    inside = F.when(rest > 0, 2 * rest / (first + root)).otherwise(0.0)
    return F.least(F.lit(1.0), (k + inside) / steps)


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: int = 2) -> DataFrame:
    """How often and when a run takes each row of ``docs`` (doc_id, text, source).

    ``weights`` has one row per source (null included): source, weight, and
    schedule, an array of two or more relative weights over time, not all zero.

    Returns one row per copy, numbered from 0 in ``copy``: doc_id, text_hash,
    source, size (words), source_size, target, taken (words taken of the
    document, repeats counted) and position.  A document that isn't taken has
    one row, with copy 0 and no position.  Documents are taken whole, at most
    ``most`` times, and a source is read through before it repeats.  Its taken
    words differ from its target by at most half a document, and that is seldom
    a large one, because documents of over a hundredth of their source are
    chosen first, by size.  Null and empty texts have size 0 and aren't taken.
    """
    rows = staged(docs.select("doc_id", text_hash("text").alias("text_hash"), "source",
                              word_count(F.col("text")).alias("size")), "mixing")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = staged(with_source(sizes, weights), "mixing")
    targets = source_targets(sources, share, most).drop("schedule")
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text_hash"), 24)  # 40 bits
    slice_of = F.shiftright(F.col("draw"), 32).cast("int")
    large = F.col("size") * 100 > F.col("source_size")
    rows = with_source(rows, targets).withColumn("draw", draw)
    first_large = F.when(F.col("slice") == -1, -F.col("size")).otherwise(F.col("draw"))
    rows = running_total(rows.withColumn("slice", F.when(large, -1).otherwise(slice_of)), "size",
                         [first_large, "doc_id", "text_hash"], "before")
    middle = F.col("before") + F.col("size") / 2
    copies = sum(((F.col("size") > 0) & (middle + k * F.col("source_size") <= F.col("target"))).cast("int")
                 for k in range(most))
    rows = staged(rows.withColumn("copies", copies).withColumn("taken", F.col("copies") * F.col("size")).drop("before"), "mixing")

    taken = rows.groupBy("source").agg(F.sum("taken").alias("source_taken"))
    timed = in_relation(staged(with_source(taken, sources.select("source", "schedule")), "mixing"))
    timed = staged(timed.withColumn("areas", running_areas(F.col("schedule"))), "mixing")
    each = (rows.withColumn("copy", F.explode(F.sequence(F.lit(0), F.greatest("copies", F.lit(1)) - 1)))
            .withColumn("slice", F.col("copy") * SLICES + slice_of)
            .withColumn("words", F.when(F.col("copies") > 0, F.col("size")).otherwise(0)))
    each = with_source(running_total(each, "words", ["draw", "doc_id", "text_hash"], "before"), timed)
    position = F.when(F.col("copies") > 0, moment(F.col("before") / F.col("source_taken"), F.col("schedule"), F.col("areas")))
    return each.select("doc_id", "text_hash", "source", "size", "source_size", "target", "taken", "copy",
                       position.alias("position"))


def in_training_order(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as ``plan`` (of :func:`mix`) takes them, sorted by position.

    Rows that repeat doc_id, text and source share the positions of one.
    """
    plan = plan.where("position is not null").groupBy("doc_id", "text_hash", "source", "copy").agg(F.min("position").alias("position"))
    plan = plan.select(*[F.col(c).alias(f"plan_{c}") for c in plan.columns])
    same = (docs["doc_id"].eqNullSafe(plan["plan_doc_id"]) & docs["source"].eqNullSafe(plan["plan_source"])
            & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == plan["plan_text_hash"]))
    order = plan["plan_position"], plan["plan_text_hash"]
    return docs.join(plan, same).repartitionByRange(*order).sortWithinPartitions(*order).select(*[docs[c] for c in docs.columns])
