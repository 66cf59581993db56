"""Sales by country, order, store and salesperson."""

from tallyhouse.plans.sales.countries import (
    approx_order_value_quantiles,
    monthly_country_orders,
    orders_to_country,
    sales_by_country,
)
from tallyhouse.plans.sales.order_values import (
    first_and_dearest_orders,
    flagged_orders,
    moving_revenue,
    order_line_summary,
)
from tallyhouse.plans.sales.sellers import (
    daily_sales_leader,
    salesperson_sales,
    store_sales,
)

__all__ = [
    "approx_order_value_quantiles",
    "daily_sales_leader",
    "first_and_dearest_orders",
    "flagged_orders",
    "monthly_country_orders",
    "moving_revenue",
    "order_line_summary",
    "orders_to_country",
    "sales_by_country",
    "salesperson_sales",
    "store_sales",
]
