"""Warehouse loads, order maintenance, seat allocation and business reports on PySpark."""

from tallyhouse.session import build_session
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session", "read_table"]
