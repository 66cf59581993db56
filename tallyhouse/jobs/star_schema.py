"""Load the sales star schema: the date dimension, SCD Type 2 person dimension and sales facts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_key, date_literal, to_calendar_date
from tallyhouse.functions.logic import is_true, zero_if_null
from tallyhouse.jobs.dimensions import (
    PERSON_SPEC,
    dimension_table_name,
    load_pending_extracts,
)
from tallyhouse.operators.calendar_days import generate_calendar_days
from tallyhouse.operators.joins import key_range_filter, join_aggregated, get_key_bounds
from tallyhouse.session import materialize
from tallyhouse.sources.splits import PartitionSpec
from tallyhouse.sources.warehouse import Warehouse

DIM_DATE = "dim_date"
DIM_PERSON = dimension_table_name(PERSON_SPEC, 2)
FACT_SALES = "fact_sales"
FACT_SALES_REJECTS = "fact_sales_rejects"

# Divisors that truncate a yyyyMMdd date key to each partition granularity.
_PERIOD_DIVISORS = {"day": 1, "month": 100, "year": 10_000}
_PERSON_VERSION_COLUMNS = ("person_sk", "version_start", "email_promotion")
_PERSON_SK_WATERMARK = "fact_sales:person_sk"


def load_dim_date_year(warehouse: Warehouse, day: date | str) -> None:
    """Add the calendar year containing ``day`` to the date dimension if it is missing."""
    load_dim_date_years(
        warehouse,
        warehouse.spark.range(1).select(date_literal(day).alias("day")),
        "day",
    )


def load_dim_date_years(warehouse: Warehouse, df: DataFrame, date_col: str) -> None:
    """Add every year that occurs in ``date_col`` and is missing from the date dimension."""
    warehouse.commit(append={DIM_DATE: _get_missing_dates(warehouse, df, date_col)})


def load_star_schema(
    warehouse: Warehouse,
    lines: DataFrame,
    headers: DataFrame,
    customers: DataFrame,
    extracts: DataFrame,
    period: str = "year",
) -> None:
    """Update both dimensions and append new order lines to the fact table.

    Each fact references the date dimension by ``sk_date``, and by ``person_sk`` the version of the
    customer's contact effective on the order date. Lines without a header go to the rejects table
    and are retried on the next load. A new fact table is partitioned by day, month or year.
    """
    if period not in _PERIOD_DIVISORS:
        raise ValueError(
            f"Facts are partitioned by one of {list(_PERIOD_DIVISORS)}, not {period!r}."
        )
    load_person_extracts(warehouse, extracts)
    if FACT_SALES in warehouse:
        lines = _get_new_order_lines(warehouse, lines)
        headers = materialize(
            headers.filter(key_range_filter(lines, "order_id")).join(
                lines, "order_id", "semi"
            )
        )

    orders = headers.select("order_id", "customer_id", "order_date").join(
        customers.select("customer_id", "person_id"), "customer_id", "left"
    )
    facts = lines.join(
        _join_person_version(orders, warehouse.read(DIM_PERSON)), "order_id"
    ).select(
        "line_id",
        "order_id",
        date_key("order_date").alias("sk_date"),
        "order_date",
        "customer_id",
        "person_id",
        *_PERSON_VERSION_COLUMNS,
        "product_id",
        "qty",
        "line_total",
    )
    orphans = _find_orphan_lines(lines, headers).withColumn(
        "reason", F.lit("no_header")
    )
    warehouse.commit(
        append={
            FACT_SALES: facts,
            DIM_DATE: _get_missing_dates(warehouse, headers, "order_date"),
        },
        replace={FACT_SALES_REJECTS: orphans},
        marks={_PERSON_SK_WATERMARK: _get_max_person_sk(warehouse)},
        split_by={FACT_SALES: PartitionSpec("sk_date", _PERIOD_DIVISORS[period])},
    )


def load_person_extracts(warehouse: Warehouse, extracts: DataFrame) -> None:
    """Load person extracts, including late-arriving rows, and restate the affected facts.

    Every change to a person adds a version with a higher surrogate key, so a watermark on that key
    identifies whose facts to recheck, even after a failure between the two commits. Only
    partitions containing a restated fact are rewritten.
    """
    load_pending_extracts(warehouse, extracts, PERSON_SPEC, [2])
    if FACT_SALES not in warehouse:
        return
    watermark = warehouse.mark(_PERSON_SK_WATERMARK)
    max_sk = _get_max_person_sk(warehouse)
    if watermark == max_sk:
        return
    versions = warehouse.read(DIM_PERSON)
    new_versions = materialize(
        versions.filter(F.col("person_sk") > watermark).select(
            "person_id", "start_date"
        )
    )
    min_start_date, _ = get_key_bounds(new_versions, "start_date")
    candidate_facts = (
        warehouse.read(FACT_SALES)
        .filter(F.col("sk_date") >= date_key(min_start_date))
        .join(new_versions, "person_id", "left_semi")
        .withColumnRenamed("person_sk", "former_sk")
        .drop(*_PERSON_VERSION_COLUMNS)
    )
    rekeyed_facts = _join_person_version(
        candidate_facts, versions.join(new_versions, "person_id", "left_semi")
    )
    changed_facts = materialize(
        rekeyed_facts.filter(~F.col("person_sk").eqNullSafe(F.col("former_sk"))).drop(
            "former_sk"
        )
    )
    updated_partitions = warehouse.section(
        FACT_SALES, changed_facts
    ).with_keys_replaced(changed_facts.select("line_id"), changed_facts)
    warehouse.commit(
        replace={FACT_SALES: updated_partitions}, marks={_PERSON_SK_WATERMARK: max_sk}
    )


def build_restatement_report(before: Warehouse, after: Warehouse) -> DataFrame:
    """Report each person version's status and fact counts across two warehouse snapshots."""

    def summarize_versions(warehouse: Warehouse, alias: str) -> DataFrame:
        counts = (
            warehouse.read(FACT_SALES)
            .groupBy("person_sk")
            .agg(F.count("*").alias("lines"))
        )
        state = F.struct(
            "end_date", "email_promotion", zero_if_null("lines").alias("lines")
        )
        versions = warehouse.read(DIM_PERSON).join(counts, "person_sk", "left")
        return versions.select("person_id", "start_date", state.alias(alias))

    status = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "withdrawn")
        .otherwise("kept")
    )
    joined = summarize_versions(before, "old").join(
        summarize_versions(after, "new"), ["person_id", "start_date"], "full"
    )
    return joined.select(
        "person_id",
        "start_date",
        "new.end_date",
        F.coalesce("new", "old")["email_promotion"].alias("email_promotion"),
        status.alias("status"),
        zero_if_null("old.lines").alias("lines_before"),
        zero_if_null("new.lines").alias("lines_after"),
    )


def _get_missing_dates(warehouse: Warehouse, df: DataFrame, date_col: str) -> DataFrame:
    years = df.select(
        F.year(to_calendar_date(date_col)).alias("calendar_year")
    ).distinct()
    if DIM_DATE in warehouse:
        years = years.join(warehouse.read(DIM_DATE), "calendar_year", "left_anti")
    return generate_calendar_days(years)


def _get_new_order_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Materialize the lines not yet in the fact table, plus previously rejected lines to retry."""
    existing_facts = warehouse.read(FACT_SALES).filter(
        key_range_filter(lines, "line_id")
    )
    retry_lines = warehouse.read(FACT_SALES_REJECTS).join(lines, "line_id", "left_anti")
    return materialize(
        lines.join(existing_facts, "line_id", "left_anti").unionByName(
            retry_lines.drop("reason")
        )
    )


def _join_person_version(orders: DataFrame, versions: DataFrame) -> DataFrame:
    intervals = versions.withColumnRenamed("start_date", "version_start")
    order_date = F.col("order_date")
    as_of_conditions = [
        F.col("version_start") <= order_date,
        ~is_true(F.col("end_date") <= order_date),
    ]
    intervals = intervals.select("person_id", *_PERSON_VERSION_COLUMNS, "end_date")
    return join_aggregated(
        orders, intervals, ["person_id"], "left", as_of_conditions
    ).drop("end_date")


def _get_max_person_sk(warehouse: Warehouse) -> int:
    return (
        warehouse.read(DIM_PERSON).select(zero_if_null(F.max("person_sk"))).first()[0]
    )


def _find_orphan_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the lines that have no order header.

    Missing order IDs are found first: they are usually few enough to avoid shuffling the lines.
    """
    missing_order_ids = (
        lines.select("order_id")
        .distinct()
        .join(
            headers.select("order_id", F.lit(True).alias("has_header")),
            "order_id",
            "left",
        )
        .filter(F.col("has_header").isNull())
    )
    return lines.join(materialize(missing_order_ids), "order_id", "left_semi")
