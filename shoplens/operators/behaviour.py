"""How persons buy and what they say: segments, products bought by the same persons, and terms of reviews."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .commerce import MONEY
from .profile import top_k
from .quantiles import positioned_counts, value_counts


def paid_orders(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Orders of known customers with the customer's columns and ``paid``, the exact price of their items, or 0.

    Exact copies of a row count once.
    """
    paid = items.distinct().groupBy("order_id").agg(F.sum(F.col("price").cast(MONEY)).alias("paid"))
    return (orders.distinct().join(customers.distinct(), "customer_id").join(paid, "order_id", "left")
            .withColumn("paid", F.coalesce("paid", F.lit(0).cast(MONEY))))


def customer_segments(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Every buyer graded from 1 to 5 by how recently, how often and for how much they bought.

    A grade is 1 plus five times the share of persons who do strictly worse, rounded down.
    """
    bought = paid_orders(orders, customers, items).where("order_purchase_timestamp is not null")
    persons = bought.groupBy("customer_unique_id").agg(
        F.to_date(F.max("order_purchase_timestamp")).alias("last"), F.count(F.lit(1)).alias("orders"), F.sum("paid").alias("revenue")).checkpoint()
    latest = persons.agg(F.max("last")).first()[0]
    persons = persons.select("customer_unique_id", F.datediff(F.lit(latest), "last").alias("recency_days"), "orders", F.col("revenue").cast("double").alias("revenue"))
    # The larger, the better; persons are counted per value, as many share one.
    measures = {"recency_score": -F.col("recency_days"), "frequency_score": F.col("orders"), "monetary_score": F.col("revenue")}
    for name, value in measures.items():
        persons = persons.withColumn(f"_{name}", value.cast("double"))
    long = persons.select(F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), F.col(f"_{name}").alias("value")) for name in measures])))
    places = positioned_counts(value_counts(long, ["measure"], "value"), ["measure"], "value")
    grades = places.select("measure", "value", (1 + F.floor(5 * F.col("_lo") / F.col("_n"))).cast("int").alias("grade")).checkpoint()
    for name in measures:
        own = grades.where(F.col("measure") == name).select(F.col("value").alias(f"_{name}"), F.col("grade").alias(name))
        persons = persons.join(own, f"_{name}")
    return persons.select("customer_unique_id", "recency_days", "orders", "revenue", *measures, F.concat(*measures).alias("segment"))


#: How far each product's list of alike products is read at first, and how much further each time that isn't enough.
LIST_ROWS, DEEPER = 50, 8
#: Scores count to 9 decimals, so closer ones may tie.
NEAR = 2e-9


def alike_products(baskets: DataFrame, buyers: DataFrame) -> DataFrame:
    """(product, other, part, place): which products the same persons buy, the most alike first for each product.

    ``part`` is how many bought both, divided by the root of the product of how many bought each.
    """
    both = (baskets.where("size(items) > 1").select("persons", "items", F.explode("items").alias("product")).select("persons", "product", F.explode("items").alias("other"))
            .where("product <> other").groupBy("product", "other").agg(F.sum("persons").alias("both")))
    own, others = buyers.select("product", F.col("buyers").alias("own")), buyers.select(F.col("product").alias("other"), "buyers")
    parts = both.join(own, "product").join(others, "other").select("product", "other", (F.col("both") / F.sqrt(F.col("own") * F.col("buyers"))).alias("part"))
    return parts.withColumn("place", F.row_number().over(Window.partitionBy("product").orderBy(F.desc("part"), "other")))


def _leading(lines: DataFrame, alike: DataFrame, k: int, depth: int) -> DataFrame:
    """(basket, other, settled): products that can be among the k best of a basket, from the first ``depth`` of each list.

    A basket is settled if nothing further down can be.  One that isn't has its own products instead.
    """
    following = alike.where(F.col("place") == depth + 1).select("product", F.col("part").alias("rest"))
    lines = lines.join(following, "product", "left").withColumn("rest", F.coalesce("rest", F.lit(0.0)))
    row = lambda other, part, rest, hidden, own: [F.col("basket"), F.col(other).alias("other"), part.alias("part"), rest.alias("rest"), hidden.alias("hidden"), F.lit(own).alias("own")]
    zero = F.lit(0.0)
    seen = lines.join(alike.where(F.col("place") <= depth).select("product", "other", "part"), "product").select(*row("other", F.col("part"), F.col("rest"), zero, False))
    seen = (seen.unionByName(lines.select(*row("product", zero, zero, F.col("rest"), True))).repartition("basket").groupBy("basket", "other")
            .agg(F.sum("part").alias("score"), F.sum("rest").alias("rest"), F.sum("hidden").alias("hidden"), F.max("own").alias("own")))
    basket = Window.partitionBy("basket")
    seen = seen.withColumn("hidden", F.sum("hidden").over(basket)).withColumn("place", F.row_number().over(basket.orderBy("own", F.desc("score"))))
    least = F.coalesce(F.max(F.when((F.col("place") == k) & ~F.col("own"), F.col("score"))).over(basket), zero) - NEAR
    seen = seen.withColumn("least", least).withColumn("settled", (F.col("hidden") == 0) | (F.col("hidden") < F.col("least")))
    possible = F.col("score") + F.col("hidden") - F.col("rest") >= F.col("least")
    return seen.where(F.when(F.col("settled"), ~F.col("own") & possible).otherwise(F.col("own"))).select("basket", "other", "settled")


def basket_scores(lines: DataFrame, alike: DataFrame, k: int) -> DataFrame:
    """(basket, product, score) of all products that can be among the k best of each basket in ``lines`` (basket, product)."""
    found, left, depth = [], lines, LIST_ROWS
    while True:
        leading = _leading(left, alike, k, depth).checkpoint()
        found.append(leading.where("settled"))
        left = leading.where("not settled").select("basket", F.col("other").alias("product"))
        if left.isEmpty():
            break
        depth *= DEEPER
    leading = reduce(DataFrame.unionByName, found).select("basket", "other")
    return (leading.join(lines, "basket").join(alike.select("product", "other", "part"), ["product", "other"])
            .groupBy("basket", F.col("other").alias("product")).agg(F.round(F.sum("part"), 9).alias("score")).where("score > 0"))


def recommend_products(interactions: DataFrame, k: int = 5) -> DataFrame:
    """For each person the k best products they haven't bought, by what others bought who share their purchases.

    A product's score adds up, over the person's products, how many bought
    both, divided by the root of the product of how many bought each.  The
    most bought products fill up the list.  Persons who bought the same
    products get the same list, so each such basket is scored once, and lists
    of alike products are only read as far as they can matter.
    """
    if not 3 <= k <= 10:
        raise ValueError("k must lie between 3 and 10")
    pairs = interactions.select("customer_unique_id", "product_id").dropna().distinct().checkpoint()
    products = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")).withColumn("product", F.monotonically_increasing_id()).checkpoint()
    persons = (pairs.join(products.select("product_id", "product"), "product_id")
               .groupBy("customer_unique_id").agg(F.array_sort(F.collect_list("product")).alias("items")).checkpoint())
    baskets = persons.groupBy("items").agg(F.count(F.lit(1)).alias("persons")).withColumn("basket", F.monotonically_increasing_id()).checkpoint()
    lines = baskets.select("basket", F.explode("items").alias("product"))
    scored = basket_scores(lines, alike_products(baskets, products).checkpoint(), k).join(products, "product")
    best = Window.partitionBy("basket").orderBy(F.desc("score"), F.desc("buyers"), "product_id")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    scored = ranked(scored).select("basket", "product", "product_id", "buyers", "score").checkpoint()
    # A basket of b products with fewer than k scored ones finds the rest among the b + 2k most bought.
    found = scored.groupBy("basket").agg(F.count(F.lit(1)).alias("found"))
    short = baskets.join(found, "basket", "left").where(F.coalesce("found", F.lit(0)) < k).select("basket", (F.size("items") + 2 * k).alias("reach"))
    most = top_k(products, [F.desc("buyers"), F.asc("product_id")], short.agg(F.max("reach")).first()[0] or 0, "place")
    fill = (short.select("basket", F.explode(F.sequence(F.lit(1), F.col("reach"))).alias("place")).join(most, "place")
            .select("basket", "product", "product_id", "buyers", F.lit(0.0).alias("score"))
            .join(lines.unionByName(scored.select("basket", "product")), ["basket", "product"], "left_anti"))
    advice = ranked(scored.unionByName(fill)).groupBy("basket").agg(F.collect_list(F.struct("rank", "product_id", "score", "buyers")).alias("advice"))
    return persons.join(baskets.join(advice, "basket").select("items", "advice"), "items").select("customer_unique_id", F.inline("advice"))


WORD = re.compile(r"[^\W\d_]+")


def terms_of(*texts: str | None) -> set[str]:
    """All words and pairs of successive words, in lower case and composed form; only letters make words."""
    found: set[str] = set()
    for text in texts:
        text = unicodedata.normalize("NFC", (text or "").lower())
        # The pattern also takes letter-like numbers and signs, which separate words here.
        words = WORD.findall(text if text.isascii() else "".join(c if unicodedata.category(c)[0] == "L" else " " for c in text))
        found.update(words, map(" ".join, zip(words, words[1:])))
    return found


def review_terms(reviews: DataFrame) -> DataFrame:
    """Number and mean score of the reviews that contain each term, and the mean score of all other reviews with words."""
    @F.pandas_udf("array<string>")
    def terms(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for titles, messages in batches:
            yield pd.Series([sorted(terms_of(a, b)) for a, b in zip(titles, messages)], dtype=object)

    said = (reviews.where("review_score is not null").select("review_score", terms("review_comment_title", "review_comment_message").alias("terms"))
            .checkpoint().where("size(terms) > 0"))
    total = said.agg(F.count(F.lit(1)).alias("n"), F.sum("review_score").alias("score")).first()
    counted = said.select("review_score", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("review_score").alias("score"))
    others = F.try_divide(F.lit(total["score"]) - F.col("score"), F.lit(total["n"]) - F.col("reviews"))
    return counted.select("term", "reviews", (F.col("score") / F.col("reviews")).alias("mean_score"), others.alias("other_mean_score"))
