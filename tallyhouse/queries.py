"""Registry of built-in queries by name, with lookup of their equivalent SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from tallyhouse import streaming
from tallyhouse.plans import (
    college,
    customers,
    dimensions,
    orders,
    products,
    sales,
    staff,
    upkeep,
)

Query = Callable[..., DataFrame]

QUERY_PACKAGES = (
    sales,
    customers,
    products,
    staff,
    college,
    orders,
    dimensions,
    upkeep,
    streaming,
)

QUERIES: dict[str, Query] = {
    name: getattr(pkg, name) for pkg in QUERY_PACKAGES for name in pkg.__all__
}


def get_equivalent_sql(query: Query) -> str | None:
    """Return the DuckDB SQL for ``query`` with default arguments, or ``None`` if it has none."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
