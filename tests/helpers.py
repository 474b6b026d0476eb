"""Builders for small hand-made tables with a table-order column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlink.sources.tables import ORD


def ordered(spark: SparkSession, rows: list[tuple], schema: str, src: int = 0) -> DataFrame:
    """A DataFrame whose ``_ord`` follows the list order (rank ``src``)."""
    df = spark.createDataFrame([(i,) + tuple(r) for i, r in enumerate(rows)], "_i long, " + schema)
    order = F.struct(F.lit(src).alias("src"), F.lit("mem").alias("file"), F.lit(0).cast("long").alias("block"),
                     F.col("_i").alias("pos"))
    return df.withColumn(ORD, order).drop("_i")


RESTAURANT_A = ("restaurant_id string, restaurant_name string, latitude double, longitude double, address string, "
                "restaurant_rating double, review_count bigint, district_name string, platform_id string, "
                "district_id bigint, city_name string, city_id bigint")
RESTAURANT_B = ("restaurant_id string, restaurant_name string, latitude double, longitude double, address string, "
                "restaurant_rating double, review_count bigint, city_name string, district_name string, "
                "platform_id string, city_id bigint, district_id bigint")


def listing_a(rid, name, address, rating):
    return (rid, name, 10.0, 106.0, address, rating, 5, "quận 1", "0", 2, "TP. Hồ Chí Minh", 1)


def listing_b(rid, name, address, rating):
    return (rid, name, 10.0, 106.0, address, rating, 5, "TP. HCM", "quận 1", "1", 1, 2)
