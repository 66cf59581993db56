"""Small random tables with many nulls, ties, duplicates, orphaned keys and boundary values.

All names, emails and malformed strings are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

NAMES = [
    "Ann",
    "ann",
    "aNN lee",
    "eL-BA",
    " Bo",
    "",
    "Élan",
    "ßeta",
    "DİLEK",
    "Ｚ",
    "𝒜da",
    "Zoë",
]
NOTES = [
    "",
    "NULL",
    "é" * 8,
    "x" * 15,
    "x" * 16,
    ' a,"b"\\ ',
    "one\r\ntwo\n",
    "\\N",
    "😀",
]
PRODUCT_NAMES = [
    "Tofu",
    "tofu",
    "Chai",
    "Chai ",
    "Anise",
    "apple, red",
    " Ale",
    "Äpfel",
    "",
    "😀",
]
EMAILS = [
    "a@example.com",
    "A.b-c_1@example.com",
    "1a@example.com",
    "a@example.com\n",
    "",
]
EMAILS += ["a@Example.com", "a@exampleXcom", "é@example.com"]
DIET_CODES = [
    "DIAB1",
    "x diab100 y",
    "DIAB1x",
    "XDIAB1",
    "DIAB1\n",
    "x\tDIAB1",
    "DİAB1",
    "DIAB1٣",
]
PATHS = [
    "/",
    "/1/",
    "/2/",
    "/1/1/",
    "/1/2/",
    "/1/2/3/",
    "/1",
    "1/",
    "",
    "//",
    "/1//",
    "/1/\n",
]
CITIES = ["London", "london", "Berlin", "Berlin ", "Lyon", "Ohio"]
STATES = ["Ohio", "Bavaria", "Kent", "kent"]
COUNTRIES = ["Canada", "canada", "France", "Éire", *(f"Land {n}" for n in range(9))]
TIMESTAMPS = [
    datetime(1996, 12, 30, 23, 59, 59, 999_999),
    datetime(1997, 1, 1),
    datetime(1998, 1, 1),
    datetime(1998, 1, 1, 0, 0, 1),
    datetime(2000, 12, 31),
    datetime(2019, 3, 10, 2, 30),
    datetime(2019, 6, 27, 23, 59),
    datetime(2019, 6, 28),
    datetime(2019, 7, 27, 23, 59),
    datetime(2019, 7, 28),
    datetime(2020, 1, 1),
    datetime(2020, 2, 1),
    datetime(2020, 2, 29, 23, 59, 59),
    datetime(2020, 3, 1),
    datetime(2020, 7, 1),
    datetime(2020, 7, 13),
    datetime(2020, 7, 13, 23, 59, 59, 999_999),
    datetime(2020, 7, 14),
]
DATES = sorted(
    {ts.date() for ts in TIMESTAMPS} | {date(2019, 8, 16), date(2019, 8, 17)}
)
SUBJECTS = ["S1", "S2", "S3", "S4", "S5", "S6", "s1", "Ｓ", "𝒮"]
REQUESTED_SUBJECTS = [*SUBJECTS, "S1", "S1", "?"]
PROMOTIONS = [-1, 0, 0, 1]
JOB_LEVELS = ["Founder", "Lead Manager", "Senior Manager", "Manager", "Employee"]
REQUEST_TYPES = (
    ["insert"] * 8 + ["update"] * 5 + ["delete", "delete", "get", "INSERT", "ping"]
)


def _parse_decimals(values: str) -> list[Decimal]:
    return [Decimal(value) for value in values.split()]


MONEY_VALUES = _parse_decimals(
    "0 0.0049 0.005 -3.335 10 200 200.0001 1234.5678 600000 99999999999.9999"
)
SALARIES = _parse_decimals(
    "0 0.5 -105.5 19999.99 20000 29999.99 30000 30500.75 50000 50000.01"
)
COSTS = _parse_decimals("0 0 1 -1 2.5 1000.01 99999999.99")


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def choice_or_null(values):
        return None if rng.random() < 0.12 else rng.choice(values)

    def skewed_key(max_id):
        """Return a possibly orphaned foreign key, skewed so that id 1 gets a third of the rows."""
        return 1 if rng.random() < 0.33 else rng.randint(-1, max_id + 2)

    def random_array(make_element, max_length=4):
        if rng.random() < 0.1:
            return None
        return [
            None if rng.random() < 0.1 else make_element()
            for _ in range(rng.randint(0, max_length))
        ]

    def random_structs(max_length=4, **fields):
        return random_array(lambda: random_row(**fields), max_length)

    def random_row(**fields):
        return {name: choice_or_null(values) for name, values in fields.items()}

    def with_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 6)

    def ids_with_gaps(max_id):
        return [n for n in range(-1, max_id + 1) if n == 1 or rng.random() > 0.1]

    def random_names():
        return random_row(first_name=NAMES, last_name=NAMES[:4])

    def random_pricing():
        return random_row(
            unit_price=MONEY_VALUES, discount=_parse_decimals("0 0.05 0.5")
        )

    def request_time(seq):
        return datetime(2020, 7, 14) + timedelta(seconds=seq)

    student_ids = [f"{n}" for n in range(1, 59)] + ["Ｚ", "𝒜", ""]
    task_days = [date(2020, 1, 1) + timedelta(days=n) for n in range(400)]

    def random_task():
        start = rng.choice(task_days)
        end = start + timedelta(days=rng.randint(-1, 6))
        return random_row(
            project_code=["P1", "p1", "P2"], start_date=[start], end_date=[end]
        )

    tables = {
        "order_headers": [
            {
                "order_id": n,
                "customer_id": skewed_key(30),
                "ship_to_address_id": choice_or_null([skewed_key(60)]),
                "order_date": rng.choice(TIMESTAMPS),
                "recorded_at": rng.choice(TIMESTAMPS),
                **random_row(
                    salesperson_id=range(-3, 8), wanted_date=DATES, ship_date=DATES
                ),
                **random_row(
                    order_status=["shipped", "approved", "Shipped", "", "NULL"]
                ),
                **random_row(total_due=MONEY_VALUES, order_note=NOTES),
            }
            for n in ids_with_gaps(150)
        ],
        "order_lines": [
            {
                "line_id": n,
                "order_id": skewed_key(150),
                "product_id": skewed_key(20),
                "qty": rng.choice([-2, 0, 1, 2, 3, 50, 100, 300]),
                "line_total": choice_or_null(MONEY_VALUES),
                **random_pricing(),
            }
            for n in ids_with_gaps(700)
        ],
        "order_requests": with_duplicates(
            [
                {
                    "seq": 7 * n,
                    "requested_at": request_time(n),
                    "request_type": (
                        "delete_order" if n % 60 == 9 else rng.choice(REQUEST_TYPES)
                    ),
                    **random_row(
                        order_id=[skewed_key(8)],
                        product_id=[skewed_key(20)],
                        qty=range(-1, 9),
                    ),
                    **random_pricing(),
                }
                for n in ids_with_gaps(600)
            ]
        ),
        "products": [
            {
                "product_id": n,
                "stock_qty": (
                    120 if n == 1 else choice_or_null([-3, 0, 1, 9, 10, 30, 2**31 - 1])
                ),
                **random_row(
                    product_name=PRODUCT_NAMES,
                    category=["A", "a", "B"],
                    subcategory=["x", "y"],
                ),
                **random_row(
                    list_price=MONEY_VALUES,
                    discontinued_date=[None, None, None, *DATES[:4]],
                ),
                **random_row(low_fats="YyNn", recyclable="YyN", diet_codes=DIET_CODES),
                **random_row(description=["boring", "Boring", "", "fine"]),
                **{
                    f"side_{axis}": choice_or_null([0, 1, 2, 2, 3, 2**31 - 1])
                    for axis in "xyz"
                },
                "purchase_qtys": random_array(
                    lambda: rng.choice([0, 0, 5, -5, 2**31 - 1])
                ),
                "offers": random_structs(
                    vendor_code=["V1", "v1", "V2"], vendor_name=NAMES
                ),
                "price_periods": random_structs(
                    6, start_date=DATES, end_date=DATES, price=MONEY_VALUES
                ),
                "reviews": random_structs(
                    9,
                    reviewer=NAMES,
                    rating=range(1, 6),
                    list_position=range(-1, 9),
                    created_on=DATES,
                ),
            }
            for n in ids_with_gaps(40)
        ],
        "customer_accounts": [
            {
                "customer_id": n,
                **random_names(),
                **random_row(
                    account_number=["A", "AN9", "AO", "AO1", "a", "", "B"], email=EMAILS
                ),
                **random_row(person_id=range(1, 35), referee_id=[1, 2, 2, 99]),
                **random_row(
                    occupation=["Doctor", "Doctor", "Professor", "Singer", "doctor"]
                ),
                **random_row(
                    store_id=range(14),
                    store_name=["Inn", "INN", "Inn ", "Inn\n", "Café", ""],
                ),
                **random_row(store_city=CITIES[:4], store_state=STATES[:3]),
                "phones": random_structs(
                    phone_type=["Fax", "fax", "Cell"], phone_number=["", "1"]
                ),
            }
            for n in ids_with_gaps(40)
        ],
        "addresses": [
            {
                "address_id": n,
                **random_row(
                    customer_id=[skewed_key(40)],
                    line1=NOTES,
                    city=CITIES,
                    state_name=STATES,
                ),
                **random_row(country_code=["UK", "US", "us", "DE"], country=COUNTRIES),
                **random_row(postal_code=["1", "01", "", "N1"]),
                **random_row(
                    lat_n=_parse_decimals("-9999.9999 0 1 2 3 4 5 9999.9999"),
                    long_w=COSTS[:6],
                ),
                **random_row(
                    insured_prior=[Decimal(n) for n in range(40)], insured_now=COSTS
                ),
            }
            for n in ids_with_gaps(60)
        ],
        "person_extracts": with_duplicates(
            [
                {
                    "person_id": n,
                    "extracted_at": ts,
                    **random_names(),
                    **random_row(email_promotion=PROMOTIONS),
                }
                for n in range(1, 31)
                for ts in TIMESTAMPS[4::2]
                if rng.random() < 0.7
            ]
        ),
        "employees": [
            {
                "employee_id": n,
                **random_names(),
                **random_row(
                    org_path=PATHS,
                    manager_id=[skewed_key(60), skewed_key(60), n - 1, n + 1, n],
                ),
                **random_row(
                    company_code=["C1", "c1", "C2"],
                    job_family="FG",
                    business_unit="UVu",
                ),
                **random_row(job_level=JOB_LEVELS),
                **random_row(
                    sub_band=["A1", "a1", "B"],
                    work_country=["India", "International", "india"],
                ),
                **random_row(
                    age=range(20, 24),
                    experience_years=range(4),
                    bonus=[0, 999, 1000, 1001],
                ),
                "salary": choice_or_null([*SALARIES, Decimal(40_000 + n)]),
                "departments": random_structs(
                    3, department=["D1", "d1", "D2"], primary_flag="YyNN"
                ),
                "monthly_costs": random_structs(
                    cost_month=["2020-01", "2020-02"],
                    cost=COSTS,
                    revenue=COSTS,
                    weight=COSTS,
                ),
                "tasks": random_array(random_task),
            }
            for n in ids_with_gaps(60)
        ],
        "students": [
            {
                "student_id": student_id,
                **random_row(student_name=NAMES, offer_salary=SALARIES),
                **random_row(
                    gpa=[9.5, 8.0, 8.0, 7.0, 0.0, -0.0, float("nan"), float("-inf")]
                ),
                "preferences": random_structs(
                    6, subject_id=REQUESTED_SUBJECTS, preference=[1, 2, 3]
                ),
                "friend_ids": random_array(
                    lambda: rng.choice([*student_ids[:6], *student_ids[-3:], "?"])
                ),
                "exams": random_array(lambda: rng.choice(["Art", "art", "Law", "?"])),
            }
            for student_id in student_ids
        ],
        "subjects": [
            {
                "subject_id": subject_id,
                "max_seats": 50,
                **random_row(
                    subject_name=["Art", "art", "Law"],
                    remaining_seats=[-1, 0, 1, 2, 4, 7],
                ),
            }
            for subject_id in SUBJECTS
        ],
        "subject_allotments": with_duplicates(
            [
                random_row(
                    student_id=[*student_ids[:25], "?"],
                    subject_id=["S1", "S2", "?"],
                    is_valid=[True, False],
                )
                for _ in range(70)
            ]
        ),
        "subject_requests": with_duplicates(
            [
                {
                    "seq": 3 * n,
                    "requested_at": request_time(n),
                    **random_row(
                        student_id=[str(skewed_key(30))], subject_id=SUBJECTS[:3]
                    ),
                }
                for n in ids_with_gaps(250)
            ]
        ),
        "events": with_duplicates(
            [
                {
                    "event_id": n % 50,
                    "ts": choice_or_null(
                        [datetime(2019, 3, 9) + timedelta(days=3) * rng.random()]
                    ),
                    **random_row(
                        user_id=range(12),
                        event_type=["view", "purchase", "View", "click"],
                    ),
                }
                for n in range(200)
            ]
        ),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
