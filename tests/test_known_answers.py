"""Check every report against hand-computed expected results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal as D

import pytest

from tallyhouse.queries import QUERIES
from tests.small_world import (
    FEB_1,
    FEB_2,
    LATE_NIGHT,
    LONG_AGO,
    MORNING,
    NEXT_DAY,
    NORTH,
    PRICE_DAY,
    RETIRED,
    SOUTH,
    TABLES,
    january_date,
)
from tests.support import assert_rows, to_multiset, write_tables

EXPECTED_RESULTS = {
    "sales_by_country": [("Canada", 100, 1, True, 380), ("France", 100, 2, True, 380)],
    "orders_to_country": [
        (1, MORNING, FEB_2, "shipped", 100, "x", None, "Berlin", "Nord", "Canada"),
        (2, MORNING, None, "approved", None, "x", None, "Berlin", "Nord", "Canada"),
    ],
    "monthly_country_orders": [
        ("2020-02", "Canada", 2, 1, 100, 0),
        ("2020-02", "France", 1, 0, 40, 0),
        ("1997-01", "France", 1, 0, 60, 0),
        ("1997-01", None, 1, 0, 100, 0),
        ("2019-07", None, 1, 0, 80, 0),
    ],
    "flagged_orders": [
        (1, 1, MORNING, 100, True, False, False),
        (2, 1, MORNING, None, True, False, True),
        (3, 1, NEXT_DAY, 40, True, False, False),
        (4, 2, LONG_AGO, 60, True, False, False),
        (5, 2, LATE_NIGHT, 80, True, False, False),
        (6, 3, LONG_AGO, 100, True, False, False),
    ],
    "first_and_dearest_orders": [
        ("first", 4, 2, LONG_AGO, 60),
        ("dearest", 1, 1, MORNING, 100),
        ("dearest", 6, 3, LONG_AGO, 100),
    ],
    "order_line_summary": [
        (1, 1, MORNING, 80, 41, 1, 40, 20.5, False, 1),
        (4, 2, LONG_AGO, 80, 2, 2, 2, 2.0, False, 2),
        (3, 1, NEXT_DAY, 60, 60, 60, 60, 60.0, False, 3),
        (9, None, None, 7, 301, 301, 301, 301.0, True, 4),
    ],
    "store_sales": [("Inn", 5, 280, False, False), (None, 1, 100, False, False)],
    "salesperson_sales": [
        (1, "Ada Ng", 1, 100, 1, 1, 100, False),
        (2, None, 2, 40, 2, 2, 40, False),
    ],
    "daily_sales_leader": [(FEB_1, 2, 1, 1, "Ada Ng"), (FEB_2, 1, 2, 1, None)],
    "daily_active_customers": [(LATE_NIGHT.date(), 1)],
    "first_order_metrics": [(4, 1, 25, 3, 1, D("0.33"))],
    "consecutive_order_runs": [(1, 1)],
    "mean_process_time": [(1, 1, D("1.001")), (2, 0, None)],
    "customer_directory": [
        (1, "AO", "ana eL-BA", "Inn", True, False, None, True),
        (2, "AO1", None, "Inn", True, True, "AO", True),
        (3, None, None, None, False, True, "AO1", False),
        (4, "B", "ana eL-BA", None, False, False, None, True),
    ],
    "contact_cleanup": [
        (1, "Ana", "El-ba", True),
        (2, "Bo", None, True),
        (3, None, "Zed", False),
        (4, "Ana", "El-ba", False),
    ],
    "ranked_name_pivot": [(1, None, None, None, "Zed"), (2, "eL-BA", None, None, None)],
    "customers_by_location": [
        (1, 1, "AO", "Berlin", "DE", True, False),
        (2, 2, "AO1", "London", "UK", True, True),
    ],
    "store_coverage": [
        ("city", "Berlin", 1, 3),
        ("city", "London", 1, 0),
        ("state", "Nord", 1, 2),
    ],
    "customers_near_stores": [(1, "AO", True, True)],
    "orders_in_store_dense_areas": [
        (1, 1, MORNING, 100, True, False),
        (2, 1, MORNING, None, True, False),
        (3, 1, NEXT_DAY, 40, True, False),
    ],
    "customer_order_activity": [
        (1, "ana eL-BA", 3, True, 1, 0.5),
        (2, None, 2, True, 1, 0.5),
        (3, None, 1, True, 1, 0),
        (4, "ana eL-BA", 0, False, 0, 0),
    ],
    "product_buyers": [(1, "AO", True, False), (2, "AO1", False, True)],
    "orders_per_contact": [
        ("ana", "eL-BA", "ana eL-BA", 3, False),
        ("Bo", None, None, 2, False),
    ],
    "best_customer_orders": [
        (1, 1, MORNING, 100, 140),
        (2, 1, MORNING, None, 140),
        (3, 1, NEXT_DAY, 40, 140),
    ],
    "top_customers": [(1, "ana", "eL-BA", 140, 1), (2, "Bo", None, 140, 2)],
    "orders_without_fax": [
        (4, LONG_AGO, 60, 2, "Bo", None),
        (5, LATE_NIGHT, 80, 2, "Bo", None),
    ],
    "bought_every_category": [(1, 2)],
    "bounding_box_distance": [(SOUTH[0], NORTH[0], NORTH[1], SOUTH[1], D("7.7031"))],
    "shared_value_unique_place": [(2, 7)],
    "sorted_product_catalogue": [
        (4, None, 1, None),
        (2, "Chai", 2, None),
        (1, "Tofu", 3, None),
        (3, "apple", 4, 1),
    ],
    "product_attribute_checks": [(1, True, True, True, "Yes")]
    + [(product, False, False, False, "No") for product in (2, 3, 4)],
    "low_stock_not_on_order": [(1, "Tofu", 9)],
    "vendor_catalogue": [
        ("v", "A", 1, "Tofu", "Food", 2, 2),
        ("v", "A", 2, "Chai", "Drink", 2, 2),
    ],
    "active_products_view": [(1, "Tofu", 3, "v", "B", "Food")],
    "order_products": [
        (1, 1, MORNING, 2020, "Tofu", 2),
        (2, 1, MORNING, 2020, "Chai", None),
        (3, 3, NEXT_DAY, 2020, "Tofu", 1),
        (4, 4, LONG_AGO, 1997, "Chai", 40),
    ],
    "customer_orders_view": [
        (1, "Inn", 1, MORNING, 1, "Tofu", 40, 2, 80),
        (2, "Inn", 1, MORNING, 2, "Chai", 1, None, None),
        (3, "Inn", 3, NEXT_DAY, 1, "Tofu", 60, 1, 60),
        (4, "Inn", 4, LONG_AGO, 2, "Chai", 2, 40, 80),
    ],
    "product_sales": [
        ("Tofu", 3, 401, 140, False, True),
        ("Chai", 2, 3, 80, False, True),
    ],
    "products_never_ordered": [(3, "apple"), (4, None)],
    "discontinued_products_ordered": [(2, "Chai", RETIRED)],
    "product_postal_codes": [("A1",), (None,)],
    "products_shipped_to_country": [("Tofu",), ("Chai",)],
    "subcategory_totals": [
        ("Food", "Soy", 401, 147, 2, 600),
        ("Drink", None, 3, 80, 0, 0),
        (None, None, 0, 0, 1, 400),
    ],
    "day_over_day_rise": [(1, FEB_2, 60, 40)],
    "first_year_sales": [(1, 1, 2020, 40, 2), (3, 1, 2020, 60, 1), (4, 2, 1997, 2, 40)],
    "products_by_date": [
        (FEB_1, 2, "Chai,Tofu"),
        (FEB_2, 1, "Tofu"),
        (LONG_AGO.date(), 1, "Chai"),
    ],
    "period_volume": [(1, "Tofu", 100)],
    "average_selling_price": [(1, 140, D("4.14")), (2, 0, 0)],
    "price_as_of": [(1, 10, None), (2, 6, PRICE_DAY)],
    "review_quality": [(1, 3, 2.5, D("33.33")), (2, 2, 5, 0)],
    "top_reviewer_and_product": [("reviewer", "jo", 2.0), ("product", "Chai", 5.0)],
    "cost_split": [("Eng", 2200, 4200, 34.375, 65.625), (None, 0, 0, 0.0, 0.0)],
    "cost_revenue_ratio": [
        ("HR", "2020-01", 2200, 0, None),
        ("Finance", "2020-01", 4200, 8400, 0.5),
        ("IT", None, 1500, None, None),
    ],
    "weighted_average_cost": [
        ("HR", D("2.6"), 2880 / 2.6),
        ("Finance", D("3.1"), 6520 / 3.1),
        ("IT", D("1.3"), 1500.0),
    ],
    "top_earners": [
        (1, "Ada", "Ng", 50000, 1),
        (2, "Ed", None, 50000, 2),
        (5, None, None, 25000, 3),
        (3, "Jo", "Li", 20000, 4),
        (4, "Jo", "Li", None, 5),
    ],
    "top_salaries_per_department": [
        ("D", 1, "Ada", "Ng", 50000, 1),
        ("D", 2, "Ed", None, 50000, 1),
        ("D", 3, "Jo", "Li", 20000, 2),
        ("E", 2, "Ed", None, 50000, 1),
        ("E", 3, "Jo", "Li", 20000, 2),
    ],
    "salary_statistics": [(25000, 25000, 36241)],
    "income_bands": [("Low Salary", 0), ("Average Salary", 4), ("High Salary", 0)],
    "headcount_share": [("b", 2, 40.0), (None, 3, 60.0)],
    "low_or_no_bonus": [
        (2, "Ed", None, None),
        (3, "Jo", "Li", 999),
        (4, "Jo", "Li", None),
    ],
    "direct_report_counts": [
        (1, "Ada Ng", 2, 2, False),
        (2, None, 1, 1, False),
        (3, "Jo Li", 0, 0, False),
        (4, "Jo Li", 0, 0, False),
        (5, None, 0, 0, False),
    ],
    "employee_supervisors": [
        (1, "Ada", "Ng", None, None, None, True),
        (2, "Ed", None, 1, "Ada", "Ng", False),
        (3, "Jo", "Li", 1, "Ada", "Ng", False),
        (4, "Jo", "Li", 2, "Ed", None, False),
        (5, None, None, None, None, None, False),
    ],
    "manager_report_stats": [(1, "Ada Ng", 2, 31, False), (2, None, 1, None, False)],
    "tree_node_types": list(enumerate(["Root", "Inner", "Leaf", "Leaf", "Leaf"], 1)),
    "orphaned_employees": [(5, 9, 25000)],
    "org_subtree_rollup": [
        (1, 0, 1, 3, 70000),
        (2, 1, 1, 1, 0),
        (3, 1, 1, 0, 0),
        (4, 2, 1, 0, 0),
        (5, 0, 5, 0, 0),
    ],
    "org_level_counts": [("c", "Ada Ng", 1, 0, 1, 0), ("d", None, 0, 0, 0, 1)],
    "primary_department": [(1, "D"), (2, "D")],
    "project_islands": [
        (january_date(21), january_date(21), 0, 1, 1),
        (january_date(1), january_date(20), 19, 3, 2),
    ],
    "project_experience": [("p", 3, 3.5)],
    "subject_enrolment": [("X", 2, False, 1, 25), ("Y", 1, False, 1, 25)],
    "exam_attendance_grid": [
        ("a", "Ann", "Art", 2),
        ("b", "Bea", "Art", 0),
        ("c", None, "Art", 0),
        ("d", "Dee", "Art", 0),
    ],
    "better_paid_friends": [
        ("a", "Ann", 50000, "b", 60000),
        ("a", "Ann", 50000, "c", 55000),
    ],
    "mutual_friend_pairs": [("a", "b", False), ("c", "c", True)],
    "friend_degrees": [
        ("a", 1, 3, False),
        ("b", 2, 4, True),
        ("c", 3, 4, False),
        ("d", 0, 1, False),
    ],
    "queue_within_capacity": [
        (1, 600, 600, False),
        (2, 400, 1000, True),
        (4, 1, 1001, False),
    ],
    "key_audit": [
        ("order_lines", "orphan_1", "9", None, 1),
        ("subject_allotments", "duplicate_key", "a", "X", 2),
        ("subject_allotments", "null_key", None, "X", 1),
        ("subject_allotments", "orphan_1", "e", None, 1),
    ],
    "dedupe_contacts_by_email": [
        (1, "a@example.com", "ana", "eL-BA"),
        (3, None, None, "Zed"),
        (4, None, "ana", "eL-BA"),
    ],
    "order_date_formats": [
        (1, "02/01/2020", "20200201", "02/02/2020", "20200202"),
        (2, "02/01/2020", "20200201", None, None),
        (3, "02/02/2020", "20200202", None, None),
        (4, "01/01/1997", "19970101", None, None),
        (5, "07/27/2019", "20190727", None, None),
        (6, "01/01/1997", "19970101", None, None),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected reports concurrently, since a single report leaves most cores idle."""
    input_dir = write_tables(tmp_path_factory.mktemp("world"), TABLES)
    items = (item for item in request.session.items if "results" in item.fixturenames)
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query: to_multiset(query(spark, input_dir)), QUERIES[name]
            )
            for name in (item.callspec.params["name"] for item in items)
        }


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_expected_result(results, name):
    assert results[name].result() == to_multiset(EXPECTED_RESULTS[name])


@pytest.mark.parametrize(
    "salaries, expected",
    [
        ([50000, 60000, 55000, 70000, 45000, 80000], (70000, 80000, 59979)),
        ([5, 5, None], (None, None, 0)),
    ],
)
def test_salary_statistics(spark, tables, salaries, expected):
    input_dir = tables(
        employees=[
            {"employee_id": n, "salary": salary} for n, salary in enumerate(salaries)
        ]
    )
    assert_rows(QUERIES["salary_statistics"](spark, input_dir), [expected])


def test_orphaned_employees_excludes_low_earner_with_null_manager(spark, tables):
    input_dir = tables(employees=[{"employee_id": 1, "salary": 5}])
    assert QUERIES["orphaned_employees"](spark, input_dir).isEmpty()


def test_moving_revenue_skips_days_without_orders_and_null_revenue(spark, tables):
    totals = [
        (1, 10),
        (2, 10),
        (4, None),
        (5, 10),
        (6, 10),
        (7, 10),
        (9, 7),
        (9, 7),
        (10, 1),
    ]
    orders = [
        {"order_date": datetime(2020, 1, day), "total_due": total}
        for day, total in totals
    ]
    expected = [(date(2020, 1, 9), 64, D("10.67")), (date(2020, 1, 10), 55, D("9.17"))]
    assert_rows(
        QUERIES["moving_revenue"](spark, tables(order_headers=orders)), expected
    )
