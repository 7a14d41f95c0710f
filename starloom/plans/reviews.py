"""Product reviews: a compressed columnar copy and the best-rated titles of a year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.time import year_range
from starloom.operators.aggregates import top_k
from starloom.session import new_run_dir
from starloom.sources.files import read_parquet, write_parquet
from starloom.tables import REVIEWS, read_table


def top_rated_in_year(reviews: DataFrame, year: int = 1995, k: int = 20) -> DataFrame:
    """The ``k`` titles with the highest mean rating among reviews dated in ``year``.

    The year is a half-open date range, which Parquet can check against row
    group statistics, unlike ``year(review_date) = y``.
    """
    rated = (reviews.where(year_range("review_date", year))
             .groupBy("product_title")
             .agg(F.avg("review_rating").alias("avg_rating"),
                  F.count("review_rating").alias("reviews")))
    order = [F.col("avg_rating").desc_nulls_last(), F.col("product_title").asc()]
    return top_k(rated, order, k).select("rank", "product_title", "avg_rating", "reviews")


def reviews_to_columnar(reviews: DataFrame, path: str, codec: str = "zstd") -> DataFrame:
    """Store reviews as compressed Parquet partitioned by review year; read back with the declared schema."""
    write_parquet(reviews.withColumn("review_year", F.year("review_date")), path,
                  partition_by=["review_year"], codec=codec)
    schema = T.StructType(REVIEWS.fields + [T.StructField("review_year", T.IntegerType())])
    return read_parquet(reviews.sparkSession, path, schema).drop("review_year")


def top_rated_in_year_job(spark: SparkSession, root: str) -> DataFrame:
    return top_rated_in_year(read_table(spark, root, "reviews"))


def reviews_to_columnar_job(spark: SparkSession, root: str) -> DataFrame:
    return reviews_to_columnar(read_table(spark, root, "reviews"),
                               f"{new_run_dir(spark, 'reviews_columnar')}/reviews")


TOP_RATED_IN_YEAR_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, product_title) AS INTEGER) AS rank,
       product_title, avg_rating, reviews
FROM (SELECT product_title, avg(review_rating) AS avg_rating, count(review_rating) AS reviews
      FROM reviews WHERE review_date >= DATE '1995-01-01' AND review_date < DATE '1996-01-01'
      GROUP BY product_title)
ORDER BY rank LIMIT 20
"""

REVIEWS_TO_COLUMNAR_SQL = "SELECT * FROM reviews"
