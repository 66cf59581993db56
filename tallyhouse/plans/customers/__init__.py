"""Queries on customer profiles, locations and purchasing behaviour."""

from tallyhouse.plans.customers.activity import (
    approx_active_customers,
    consecutive_order_runs,
    daily_active_customers,
    first_order_metrics,
    mean_process_time,
    repeat_order_propensity,
)
from tallyhouse.plans.customers.contacts import (
    contact_cleanup,
    customer_directory,
    ranked_name_pivot,
)
from tallyhouse.plans.customers.places import (
    customers_by_location,
    customers_near_stores,
    orders_in_store_dense_areas,
    store_coverage,
)
from tallyhouse.plans.customers.purchases import (
    best_customer_orders,
    bought_every_category,
    customer_order_activity,
    orders_per_contact,
    orders_without_fax,
    product_buyers,
    top_customers,
)
from tallyhouse.plans.customers.sites import (
    bounding_box_distance,
    shared_value_unique_place,
)

__all__ = [
    "approx_active_customers",
    "best_customer_orders",
    "bought_every_category",
    "bounding_box_distance",
    "consecutive_order_runs",
    "contact_cleanup",
    "customer_directory",
    "customer_order_activity",
    "customers_by_location",
    "customers_near_stores",
    "daily_active_customers",
    "first_order_metrics",
    "mean_process_time",
    "orders_in_store_dense_areas",
    "orders_per_contact",
    "orders_without_fax",
    "product_buyers",
    "ranked_name_pivot",
    "repeat_order_propensity",
    "shared_value_unique_place",
    "store_coverage",
    "top_customers",
]
