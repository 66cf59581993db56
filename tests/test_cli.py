"""Tests for the command-line interface."""

import re
from datetime import date

import pytest

from tallyhouse import cli
from tallyhouse.queries import QUERIES
from tests.support import assert_rows


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_every_query_has_a_command_with_help(capsys):
    parser = cli.build_parser()
    for name in QUERIES:
        assert name in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_options_are_parsed_to_keyword_argument_types():
    parse = cli.build_parser().parse_args
    assert parse(["top_customers", "d", "--offset", "20"]).offset == 20
    assert parse(["price_as_of", "d", "--day", "2020-02-29"]).day == date(2020, 2, 29)
    assert parse(["customers_by_location", "d", "--cities", "A", "B"]).cities == [
        "A",
        "B",
    ]
    assert parse(["incremental_copy", "d", "--cutoffs"]).cutoffs == []


def test_result_is_printed_or_written_to_output(spark, tables, tmp_path, capsys):
    input_dir = tables(
        employees=[{"employee_id": 1, "bonus": 5}, {"employee_id": 2, "bonus": 9}]
    )
    command = ["low_or_no_bonus", input_dir, "--below", "6"]
    cli.main(command)
    assert "employee_id" in capsys.readouterr().out
    cli.main([*command, "--output", str(tmp_path / "table")])
    assert_rows(spark.read.parquet(str(tmp_path / "table")), [(1, None, None, 5)])
    cli.main([*command, "--output", str(tmp_path / "text"), "--format", "csv"])
    (csv_path,) = (tmp_path / "text").glob("*.csv")
    assert csv_path.read_text() == "employee_id,first_name,last_name,bonus\n1,,,5\n"


def test_where_option_filters_report_on_boolean_column(tables, capsys):
    customers = [{"customer_id": n} for n in (903, 901, 902)]
    input_dir = tables(customer_accounts=customers, order_headers=[(1, 902)])
    query_args = ["--where", "NOT has_ordered", "--order-by", "customer_id"]
    cli.main(["customer_order_activity", input_dir, *query_args])
    assert re.findall(r"90\d", capsys.readouterr().out) == ["901", "903"]


def test_sql_command_resolves_raw_tables_warehouse_tables_and_date_functions(
    tables, warehouse, capsys
):
    input_dir = tables(order_headers=[(20240229,)])
    warehouse_args = ["--warehouse-dir", warehouse.root]
    cli.main(
        ["date_dimension_load", input_dir, *warehouse_args, "--year-of", "2024-07-01"]
    )
    statement = "SELECT format_date_us(date) FROM dim_date JOIN order_headers ON order_id = sk_date"
    cli.main(["sql", input_dir, *warehouse_args, "--statement", statement])
    assert "02/29/2024" in capsys.readouterr().out
