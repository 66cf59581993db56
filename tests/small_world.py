"""A synthetic dataset with nulls and ties, small enough to verify every report by hand."""

from datetime import date, datetime
from decimal import Decimal as D

MORNING = datetime(2020, 2, 1, 9)
NEXT_DAY = datetime(2020, 2, 2)
LONG_AGO = datetime(1997, 1, 1)
LATE_NIGHT = datetime(2019, 7, 27, 23, 59)
FEB_1, FEB_2, FEB_29 = (date(2020, 2, day) for day in (1, 2, 29))
PRICE_DAY = date(2019, 8, 16)
RETIRED = date(1998, 1, 1)
NORTH = (D("39.8974"), D("116.3858"))
SOUTH = (D("34.0522"), D("118.2437"))


def january_date(day: int) -> date:
    return date(2022, 1, day)


TABLES = {
    "customer_accounts": [
        (1, "AO", 10, "ana", "eL-BA", "a@example.com", "Doctor", [("Fax", "1")])
        + (None, 100, "Inn", "Berlin", "Nord"),
        (2, "AO1", 20, "Bo", None, "a@example.com", "Doctor", [("Fax", None)])
        + (1, 101, "Inn", "Berlin", "Nord"),
        (3, None, None, None, "Zed", None, "Actor", None, 2, 102, None, "Berlin"),
        (4, "B", 10, "ana", "eL-BA", None, "Cook", [], 9),
    ],
    "person_extracts": [(10, LONG_AGO)],
    "addresses": [
        (1, 1, "x", None, "Berlin", "Nord", "DE", "Canada", "A1", *NORTH, 5, 7),
        (2, 2, None, None, "London", None, "UK", "France", None, *SOUTH, 5, None),
        (3, 9, None, None, None, "Nord", None, None, "C3", None, 117, 5, 100),
    ],
    "products": [
        (
            1,
            "Tofu",
            "Food",
            "Soy",
            3,
            None,
            9,
            [None],
            [("v", "B"), ("v", "B"), (None, "x")],
        )
        + ([(FEB_1, FEB_1, 2), (FEB_1, FEB_29, 5), (None, None, 9)],)
        + (
            [
                ("kim", 5, 2, FEB_29),
                ("jo", 2, 0, date(2020, 3, 1)),
                (None, None, 1, None),
            ],
        )
        + ("y", "Y", "X diab12", "nice", 3, 4, 5),
        (2, "Chai", "Drink", None, None, RETIRED, 10, None, [("v", "A")])
        + ([(PRICE_DAY, None, 4), (PRICE_DAY, date(2019, 12, 31), 6)],)
        + ([("jo", 5, 1, FEB_1), ("kim", None, None, None)],)
        + ("Y", None, "DIAB1X", "boring", 1, 2, 3),
        (3, "apple"),
        (4, None, None, None, None, None, -1, [2]),
    ],
    "order_headers": [
        (1, 1, 1, 1, MORNING, FEB_1, FEB_2, "shipped", 100),
        (2, 1, 2, 1, MORNING, None, None, "approved", None, "é" * 8),
        (3, 1, 2, 2, NEXT_DAY, None, None, None, 40),
        (4, 2, None, 2, LONG_AGO, FEB_1, None, "shipped", 60),
        (5, 2, 9, 3, LATE_NIGHT, None, None, "Approved", 80, "x" * 15),
        (6, 3, None, None, LONG_AGO, None, None, None, 100),
    ],
    "order_lines": [
        (1, 1, 1, 40, 2, 0, 80),
        (2, 1, 2, 1),
        (3, 3, 1, 60, 1, 0, 60),
        (4, 4, 2, 2, 40, 0, 80),
        (5, 9, 1, 301, 1, 0, 7),
    ],
    "order_requests": [
        (seq, MORNING, "insert", 1, product_id, qty)
        for seq, product_id, qty in [
            (1, 1, 600),
            (1, 1, 600),
            (2, 3, 400),
            (3, 1, None),
            (4, 9, 1),
        ]
    ],
    "employees": [
        (
            1,
            "Ada",
            "Ng",
            "/",
            None,
            "c",
            "Founder",
            "Eng",
            "HR",
            "b",
            "India",
            50,
            3,
            50000,
            1000,
        )
        + (
            [("D", "N")],
            [("2020-01", 1000, 0, D("1.2")), ("2020-01", 1200, None, D("1.4"))],
        )
        + ([("p", january_date(1), january_date(10))],),
        (
            2,
            "Ed",
            None,
            "/1/",
            1,
            "c",
            "Lead Manager",
            "Eng",
            "Finance",
            "b",
            "International",
        )
        + (30, None, 50000, None, [("D", "y"), ("E", "N")])
        + ([("2020-01", 2000, 8400, D("1.5")), ("2020-01", 2200, 0, D("1.6"))],)
        + (
            [
                ("p", january_date(5), january_date(15)),
                ("p", january_date(12), january_date(20)),
            ],
        ),
        (
            3,
            "Jo",
            "Li",
            "/2/",
            1,
            "c",
            "Manager",
            None,
            "IT",
            None,
            None,
            31,
            4,
            20000,
            999,
        )
        + ([("D", "N"), ("E", "N")], [(None, 1500, None, D("1.3"))])
        + ([("p", january_date(21), january_date(21)), (None, None, january_date(1))],),
        (4, "Jo", "Li", "/1/1/", 2, "d", "Employee"),
        {"employee_id": 5, "manager_id": 9, "salary": 25000, "bonus": 2000},
    ],
    "students": [
        (
            "a",
            "Ann",
            None,
            None,
            None,
            50000,
            None,
            ["b", "c", "b", None],
            ["Art", "Art", None],
        ),
        ("b", "Bea", None, None, None, 60000, None, ["c", "a"]),
        ("c", None, None, None, None, 55000, None, ["c"], ["?"]),
        ("d", "Dee", None, None, None, None, None, ["b"]),
    ],
    "subjects": [("X", "Art"), ("Y", "Art"), ("Z", None)],
    "subject_allotments": [("a", "X", True)] * 2
    + [("b", "X", False), (None, "X", True), ("e", "Y", True)],
    "events": [
        (1, MORNING, 1, "view"),
        (2, MORNING.replace(second=1), 1, "view"),
        (3, MORNING.replace(second=2, microsecond=500), 1, "purchase"),
        (4, MORNING, 2, "view"),
        (5, MORNING, None, "purchase"),
    ],
}
