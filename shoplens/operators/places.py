"""Where customers and sellers are: cities under one spelling, and distances between zip codes."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .behaviour import paid_orders
from .joins import broadcast_if_small
from .quantiles import exact_quantiles

EARTH_KM = 6371.0


def plain_city(text: str | None) -> str | None:
    """Without accents, in lower case, with single spaces; None if nothing is left."""
    letters = "".join(c for c in unicodedata.normalize("NFD", text or "") if unicodedata.category(c)[0] != "M")
    return " ".join(letters.lower().split()) or None


def sales_by_city(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Spellings, persons, orders and revenue of every city of every state."""
    @F.pandas_udf("string")
    def plain(texts: pd.Series) -> pd.Series:
        return texts.map(plain_city)

    # Each spelling is cleaned once, however many customers use it.
    names = customers.select("customer_city").where("customer_city is not null").distinct().withColumn("city", plain("customer_city")).checkpoint()
    placed = paid_orders(orders, customers, items).join(broadcast_if_small(names), "customer_city", "left")
    # One row per spelling and person first: a large city is added up on many tasks.
    persons = placed.groupBy("customer_state", "city", "customer_city", "customer_unique_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("paid").alias("paid"))
    return persons.groupBy("customer_state", "city").agg(
        F.countDistinct("customer_city").alias("spellings"), F.countDistinct("customer_unique_id").alias("persons"),
        F.sum("orders").alias("orders"), F.sum("paid").cast("double").alias("revenue"))


def zip_areas(geolocation: DataFrame) -> DataFrame:
    """(area, lat, lng): the median position of all distinct readings whose zip code starts with ``area``, of two or three digits."""
    code = F.col("geolocation_zip_code")
    readings = geolocation.distinct().select(F.explode(F.array(F.substring(code, 1, 2), F.substring(code, 1, 3))).alias("area"), "geolocation_lat", "geolocation_lng")
    median = lambda column, name: exact_quantiles(readings, column, {name: 0.5}, ["area"]).drop("n")
    return median("geolocation_lat", "lat").join(median("geolocation_lng", "lng"), "area")


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    part = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lng1, lng2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.when(part > 1, 1.0).otherwise(part)))  # over 1 only by rounding


def delivery_by_distance(sales: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Items, mean freight and mean delivery time for every 100 km between seller and customer.

    ``sales`` has customer_zip_code and seller_zip_code.  A zip code lies where
    its first three digits do or, without readings there, its first two.
    """
    areas = broadcast_if_small(zip_areas(geolocation).checkpoint())  # at most 1,100 rows for codes of digits
    for side in ("customer", "seller"):
        for digits in (3, 2):
            own = areas.select(F.col("area").alias(f"{side}_{digits}"), F.struct("lat", "lng").alias(f"{side}_at_{digits}"))
            sales = sales.withColumn(f"{side}_{digits}", F.substring(f"{side}_zip_code", 1, digits)).join(own, f"{side}_{digits}", "left")
        sales = sales.withColumn(side, F.coalesce(f"{side}_at_3", f"{side}_at_2"))
    distance = great_circle_km(F.col("seller.lat"), F.col("seller.lng"), F.col("customer.lat"), F.col("customer.lng"))
    return sales.groupBy((F.floor(distance / 100) * 100).cast("int").alias("km_from")).agg(
        F.count(F.lit(1)).alias("items"), F.avg("freight_value").alias("mean_freight"),
        F.count("delivery_days").alias("delivered_items"), F.avg("delivery_days").alias("mean_delivery_days"))
