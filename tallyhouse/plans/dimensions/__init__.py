"""Slowly changing dimensions, the date dimension and the sales fact table."""

from tallyhouse.plans.dimensions.people import (
    current_person_snapshot,
    dimension_refresh,
    person_as_of,
    scd0_retain_load,
    scd1_overwrite_load,
    scd2_null_safe_load,
    scd2_version_load,
    scd3_previous_value_load,
    scd4_history_load,
    scd6_hybrid_load,
)
from tallyhouse.plans.dimensions.sales_star import (
    date_dimension_load,
    sales_fact_load,
    star_sales_report,
)

__all__ = [
    "current_person_snapshot",
    "date_dimension_load",
    "dimension_refresh",
    "person_as_of",
    "sales_fact_load",
    "scd0_retain_load",
    "scd1_overwrite_load",
    "scd2_null_safe_load",
    "scd2_version_load",
    "scd3_previous_value_load",
    "scd4_history_load",
    "scd6_hybrid_load",
    "star_sales_report",
]
