"""Product review metrics and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_bounds
from tallyhouse.functions.numbers import divide_and_round
from tallyhouse.sources.tables import read_table

_BILLION = 10**9


def review_quality(
    spark: SparkSession, data_dir: str, *, poor_below: int = 3
) -> DataFrame:
    """Compute each reviewed product's mean rating-to-position ratio and poor rating percentage.

    Each ratio is rounded to nine decimal places before averaging, so the score does not depend on
    summation order. The percentage uses all of the product's reviews as its denominator.
    """
    scaled_rating = (F.col("rating").cast("long") * _BILLION).cast("decimal(19,0)")
    scaled_ratio = F.round(F.try_divide(scaled_rating, F.col("list_position")))
    quality = divide_and_round(F.sum("billionths"), F.count("billionths") * _BILLION, 2)
    poor_percent = divide_and_round(
        100 * F.count_if(F.col("rating") < poor_below), F.count("*"), 2
    )
    return (
        _read_reviews(spark, data_dir)
        .withColumn("billionths", scaled_ratio)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("review_count"),
            quality.cast("decimal(12,2)").alias("quality"),
            poor_percent.cast("decimal(5,2)").alias("poor_percent"),
        )
    )


def top_reviewer_and_product(
    spark: SparkSession, data_dir: str, *, month: str = "2020-02"
) -> DataFrame:
    """Return the most active reviewer overall and the top-rated product of ``month``.

    Ties are broken by name.
    """
    reviews = _read_reviews(spark, data_dir)
    reviewer_counts = reviews.groupBy(F.col("reviewer").alias("winner")).agg(
        F.count("*").alias("score")
    )
    product_ratings = (
        reviews.filter(
            F.col("created_on").between(*month_bounds(month))
            & F.col("rating").isNotNull()
        )
        .groupBy("product_id", F.col("product_name").alias("winner"))
        .agg(F.avg("rating").alias("score"))
    )
    return _select_top_candidate(reviewer_counts, "reviewer").union(
        _select_top_candidate(product_ratings, "product")
    )


def _read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    products = read_table(spark, data_dir, "products")
    return products.select("product_id", "product_name", F.inline("reviews"))


def _select_top_candidate(candidates: DataFrame, label: str) -> DataFrame:
    top_candidate = (
        candidates.filter(F.col("winner").isNotNull())
        .orderBy(F.desc("score"), "winner")
        .limit(1)
    )
    return top_candidate.select(
        F.lit(label).alias("pick"), "winner", F.col("score").cast("double")
    )
