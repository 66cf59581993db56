"""Raw table schemas and readers.

A data directory contains one Parquet file or directory per table, named ``<table>.parquet``. No
constraints are enforced: any column except a table's ID may be null, and foreign keys may be
orphaned. Instead of a directory, reports also accept ``catalog:<database>`` to read that database's
tables, or ``warehouse:<directory>`` to read the raw tables with that warehouse's changes applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import resolve_hadoop_path
from tallyhouse.sources.splits import PartitionSpec
from tallyhouse.sources.warehouse import Warehouse

CATALOG_PREFIX = "catalog:"
WAREHOUSE_PREFIX = "warehouse:"
# Warehouse table holding the current stock level of each product whose stock has changed.
STOCK_TABLE = "stock"

_RAW_FOLDER_KEY = "raw_folder"

SCHEMAS = {
    "order_headers": """
        order_id bigint, customer_id bigint, salesperson_id bigint, ship_to_address_id bigint,
        order_date timestamp_ntz, wanted_date date, ship_date date, order_status string,
        total_due decimal(19,4), order_note string, recorded_at timestamp_ntz""",
    "order_lines": """
        line_id bigint, order_id bigint, product_id bigint, qty int, unit_price decimal(19,4),
        discount decimal(5,2), line_total decimal(19,4), tracking_number string""",
    "order_requests": """
        seq bigint, requested_at timestamp_ntz, request_type string, order_id bigint,
        product_id bigint, qty int, unit_price decimal(19,4), discount decimal(5,2)""",
    "products": """
        product_id bigint, product_name string, category string, subcategory string,
        list_price decimal(19,4), discontinued_date date, stock_qty int, purchase_qtys array<int>,
        offers array<struct<vendor_code: string, vendor_name: string>>,
        price_periods array<struct<start_date: date, end_date: date, price: decimal(19,4)>>,
        reviews array<struct<reviewer: string, rating: int, list_position: int, created_on: date>>,
        low_fats string, recyclable string, diet_codes string, description string,
        side_x int, side_y int, side_z int""",
    "customer_accounts": """
        customer_id bigint, account_number string, person_id bigint, first_name string,
        last_name string, email string, occupation string,
        phones array<struct<phone_type: string, phone_number: string>>, referee_id bigint,
        store_id bigint, store_name string, store_city string, store_state string""",
    "addresses": """
        address_id bigint, customer_id bigint, line1 string, line2 string, city string,
        state_name string, country_code string, country string, postal_code string,
        lat_n decimal(8,4), long_w decimal(8,4),
        insured_prior decimal(12,2), insured_now decimal(12,2)""",
    "person_extracts": """
        person_id bigint, extracted_at timestamp_ntz, first_name string, last_name string,
        email_promotion int""",
    "employees": """
        employee_id bigint, first_name string, last_name string, org_path string,
        manager_id bigint, company_code string, job_level string, job_family string,
        business_unit string, sub_band string, work_country string, age int,
        experience_years int, salary decimal(10,2), bonus int,
        departments array<struct<department: string, primary_flag: string>>,
        monthly_costs array<struct<cost_month: string, cost: decimal(10,2),
                                   revenue: decimal(10,2), weight: decimal(10,2)>>,
        tasks array<struct<project_code: string, start_date: date, end_date: date>>""",
    "students": """
        student_id string, student_name string, gpa double, branch string, class_section string,
        offer_salary decimal(10,2),
        preferences array<struct<subject_id: string, preference: int>>,
        friend_ids array<string>, exams array<string>""",
    "subjects": "subject_id string, subject_name string, max_seats int, remaining_seats int",
    "subject_allotments": "student_id string, subject_id string, is_valid boolean",
    "subject_requests": """
        seq bigint, requested_at timestamp_ntz, student_id string, subject_id string""",
    "events": """
        event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double,
        props string""",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table in a data directory."""
    if str(data_dir).startswith((CATALOG_PREFIX, WAREHOUSE_PREFIX)):
        raise ValueError(
            f"This job reads the files of {name}, so it needs a data folder."
        )
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read a raw table with its declared schema, applying any changes in ``warehouse_dir``."""
    if str(data_dir).startswith(WAREHOUSE_PREFIX):
        warehouse = Warehouse(spark, data_dir.removeprefix(WAREHOUSE_PREFIX))
        if not warehouse.mark(_RAW_FOLDER_KEY):
            raise ValueError(
                f"{warehouse.root} has taken over no raw table; name a data folder."
            )
        return read_current(warehouse, warehouse.mark(_RAW_FOLDER_KEY), name)
    if warehouse_dir:
        return read_current(Warehouse(spark, warehouse_dir), data_dir, name)
    if str(data_dir).startswith(CATALOG_PREFIX):
        return spark.table(f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_current(warehouse: Warehouse, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with the warehouse's changes applied, including current product stock."""
    df = read_table(warehouse.spark, data_dir, name)
    if warehouse.mark(f"adopted:{name}"):
        df = warehouse.read(name).select(*df.columns)
    if name != "products" or STOCK_TABLE not in warehouse:
        return df
    # Grouping proves the join key is unique, so the optimizer drops the join if stock is not read.
    stock_df = (
        warehouse.read(STOCK_TABLE)
        .groupBy("product_id")
        .agg(F.max("stock_qty").alias("level"))
    )
    current_qty = F.coalesce("level", "stock_qty")
    return (
        df.join(stock_df, "product_id", "left")
        .withColumn("stock_qty", current_qty)
        .drop("level")
    )


def register_raw_table(
    warehouse: Warehouse,
    data_dir: str,
    name: str,
    partition_spec: PartitionSpec | None = None,
    added: str = "",
) -> None:
    """Register a raw table so that the warehouse stores its future changes.

    ``added`` is a DDL string of extra columns, which are initially null.
    """
    if name not in warehouse:
        schema = ", ".join(filter(None, [SCHEMAS[name], added]))
        metadata = {_RAW_FOLDER_KEY: str(data_dir), f"adopted:{name}": True}
        warehouse.attach(
            name, table_path(data_dir, name), schema, partition_spec, metadata
        )


def list_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the names of the raw tables present in a data directory."""
    hadoop_paths = {
        name: resolve_hadoop_path(spark, table_path(data_dir, name)) for name in SCHEMAS
    }
    return [name for name, (fs, path) in hadoop_paths.items() if fs.exists(path)]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a raw table as a file stream that picks up new files as they arrive."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal stream path must be a directory, but a glob pattern can also match a single file.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))
