"""Order line and stock maintenance, and order views."""

from tallyhouse.plans.orders.maintenance import (
    cascade_delete_orders,
    delete_order_lines,
    get_order_lines,
    insert_order_lines,
    live_order_lookups,
    order_request_replay,
    queue_within_capacity,
    refused_order_requests,
    update_order_lines,
)
from tallyhouse.plans.orders.views import (
    customer_orders_view,
    live_order_views,
    order_date_formats,
    yesterday_orders_view,
)

__all__ = [
    "cascade_delete_orders",
    "customer_orders_view",
    "delete_order_lines",
    "get_order_lines",
    "insert_order_lines",
    "live_order_lookups",
    "live_order_views",
    "order_date_formats",
    "order_request_replay",
    "queue_within_capacity",
    "refused_order_requests",
    "update_order_lines",
    "yesterday_orders_view",
]
