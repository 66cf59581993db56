"""Test the physical plan properties that matter for large and skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_aggregated
from tallyhouse.queries import QUERIES
from tests.support import get_physical_plan, settings


@pytest.fixture
def plan_of(spark, sample_dir):
    """Yield a function that returns a query's physical plan with auto-broadcast disabled."""
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with settings(spark, no_broadcast_conf):
        yield lambda name: get_physical_plan(QUERIES[name](spark, sample_dir))


def test_join_aggregated_uses_skew_join_for_hot_key(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    df = spark.range(0, 100_000, 1, 8).selectExpr("id", "IF(id % 5 > 0, -1, id) AS key")
    with settings(spark, skew_join_conf):
        joined_df = join_aggregated(
            df, df.groupBy("key").agg(F.max("id").alias("top")), ["key"]
        )
        assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "name",
    [
        "active_products_view",
        "contact_cleanup",
        "flagged_orders",
        "low_stock_not_on_order",
        "order_date_formats",
        "price_as_of",
        "primary_department",
        "product_attribute_checks",
    ],
)
def test_row_level_queries_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("orders_to_country", "EqualTo(country,Canada)"),
        ("daily_active_customers", "GreaterThanOrEqual(order_date,2019-06-28"),
        ("low_or_no_bonus", "Or(LessThan(bonus,1000),IsNull(bonus))"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, pushed):
    assert any(
        pushed in filters
        for filters in re.findall(r"PushedFilters: (.*)", plan_of(name))
    )


@pytest.mark.parametrize("name", ["yesterday_orders_view", "period_volume"])
def test_date_range_pushes_order_id_filter_to_order_lines_scan(plan_of, name):
    (scan,) = (
        line for line in plan_of(name).splitlines() if "order_lines.parquet" in line
    )
    assert "GreaterThanOrEqual(order_id," in scan


def test_sales_by_country_scans_orders_once_with_column_pruning(plan_of):
    (scan,) = (
        line
        for line in plan_of("sales_by_country").splitlines()
        if "order_headers" in line
    )
    assert scan.endswith("struct<ship_to_address_id:bigint,total_due:decimal(19,4)>")


def test_top_k_queries_avoid_full_sort(plan_of):
    assert "TakeOrderedAndProject" in plan_of("top_customers")
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of("top_salaries_per_department")
    )
