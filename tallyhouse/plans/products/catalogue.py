"""The product catalogue: names, attributes, stock and vendors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.logic import is_true, zero_if_null
from tallyhouse.functions.numbers import is_triangle
from tallyhouse.functions.text import has_code, is_yes, starts_with
from tallyhouse.jobs.views import ACTIVE_PRODUCTS, open_view
from tallyhouse.operators.joins import with_group_totals
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.sources.tables import read_table


def sorted_product_catalogue(
    spark: SparkSession, data_dir: str, *, prefix: str = "A"
) -> DataFrame:
    """Rank products by name, both overall and among those whose name starts with ``prefix``."""
    products = read_table(spark, data_dir, "products").select(
        "product_id", "product_name"
    )
    has_prefix = starts_with("product_name", prefix)
    rank_increments = {"name_rank": F.lit(1), "prefix_rank": has_prefix}
    ranked = with_running_totals(
        products, ["product_name", "product_id"], rank_increments
    )
    return ranked.withColumn("prefix_rank", F.when(has_prefix, F.col("prefix_rank")))


def product_attribute_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    diet_code: str = "DIAB1",
    excluded_description: str = "boring",
) -> DataFrame:
    """Check each product's flags, diet codes, description and package dimensions."""
    is_odd_and_not_excluded = (F.col("product_id") % 2 == 1) & (
        F.col("description") != excluded_description
    )
    return read_table(spark, data_dir, "products").select(
        "product_id",
        (is_yes("low_fats") & is_yes("recyclable")).alias("low_fat_recyclable"),
        has_code("diet_codes", diet_code).alias("has_diet_code"),
        is_true(is_odd_and_not_excluded).alias("odd_not_boring"),
        F.when(is_triangle("side_x", "side_y", "side_z"), "Yes")
        .otherwise("No")
        .alias("triangle"),
    )


def low_stock_not_on_order(
    spark: SparkSession,
    data_dir: str,
    *,
    below: int = 10,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """List products that are nearly out of stock and have no units on order from vendors."""
    units_on_order = F.aggregate(
        "purchase_qtys", F.lit(0).cast("long"), lambda acc, qty: acc + zero_if_null(qty)
    )
    return (
        read_table(spark, data_dir, "products", warehouse_dir)
        .filter((F.col("stock_qty") < below) & (zero_if_null(units_on_order) == 0))
        .select("product_id", "product_name", "stock_qty")
    )


def vendor_catalogue(
    spark: SparkSession, data_dir: str, *, vendor: str | None = None
) -> DataFrame:
    """List each vendor's products, with the vendor's product and category counts.

    If a vendor's name has several spellings, the lexicographically smallest is used. Pass
    ``vendor`` to filter by that name.
    """
    offers = (
        _explode_vendor_offers(read_table(spark, data_dir, "products"))
        .groupBy("vendor_code", "product_id", "product_name", "category")
        .agg(F.min("vendor_name").alias("spelling"))
    )
    catalogue = with_group_totals(
        offers,
        ["vendor_code"],
        F.min("spelling").alias("vendor_name"),
        F.count("*").alias("vendor_products"),
        F.count_distinct("category").alias("vendor_categories"),
    ).select(
        "vendor_code",
        "vendor_name",
        "product_id",
        "product_name",
        "category",
        "vendor_products",
        "vendor_categories",
    )
    return (
        catalogue
        if vendor is None
        else catalogue.filter(F.col("vendor_name") == vendor)
    )


def active_products_view(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the ``active_products`` view: products still for sale, with one row per vendor."""
    return open_view(spark, data_dir, ACTIVE_PRODUCTS, warehouse_dir)


def _explode_vendor_offers(products: DataFrame) -> DataFrame:
    """Return one row per product and distinct offer, dropping offers with a null vendor code."""
    offers = products.select("*", F.inline(F.array_distinct("offers")))
    return offers.filter(F.col("vendor_code").isNotNull())
