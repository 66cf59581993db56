"""Product catalogue, price, review and demand reports."""

from tallyhouse.plans.products.catalogue import (
    active_products_view,
    low_stock_not_on_order,
    product_attribute_checks,
    sorted_product_catalogue,
    vendor_catalogue,
)
from tallyhouse.plans.products.demand import (
    day_over_day_rise,
    discontinued_products_ordered,
    first_year_sales,
    order_products,
    period_volume,
    product_postal_codes,
    product_sales,
    products_by_date,
    products_never_ordered,
    products_shipped_to_country,
    subcategory_totals,
)
from tallyhouse.plans.products.prices import average_selling_price, price_as_of
from tallyhouse.plans.products.reviews import review_quality, top_reviewer_and_product

__all__ = [
    "active_products_view",
    "average_selling_price",
    "day_over_day_rise",
    "discontinued_products_ordered",
    "first_year_sales",
    "low_stock_not_on_order",
    "order_products",
    "period_volume",
    "price_as_of",
    "product_attribute_checks",
    "product_postal_codes",
    "product_sales",
    "products_by_date",
    "products_never_ordered",
    "products_shipped_to_country",
    "review_quality",
    "sorted_product_catalogue",
    "subcategory_totals",
    "top_reviewer_and_product",
    "vendor_catalogue",
]
