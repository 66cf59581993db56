"""Helpers for building small test corpora. All text generated by these tests is synthetic."""

from __future__ import annotations

import random
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import llm
from tallyhouse.llm.tables import SCHEMAS
from tallyhouse.sources.tables import table_path
from tests.support import frame

TEXT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  WORDS ",
    "ÉCOLE école\xa0İstanbul straße",
    "<s> </s> <unk> <0x41> ▁▁marks▁",
    "nul\x00byte \x1c\x85  breaks",
    "🙂🙃 𝔘𝔫𝔦 漢字かな交じり文 ꧁",
    "12345 !!! ---",
    " " * 70 + "indented" + "=" * 90,
]


def generate_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def make_texts_df(spark, texts):
    return frame(spark, list(enumerate(texts)), TEXT_SCHEMA)


def write_corpus(output_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write the given rows as corpus tables, leaving unspecified tables empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), table_path(output_dir, name))
    return str(output_dir)


def run_sql_file(name: str, data_dir: str) -> list[tuple]:
    """Run one of the package's SQL files in DuckDB and return the result rows."""
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'")
        return conn.execute(
            Path(llm.__file__).with_name(f"{name}.sql").read_text()
        ).fetchall()
