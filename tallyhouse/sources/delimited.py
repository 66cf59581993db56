r"""Read and write UTF-8 CSV files with a header row and RFC 4180 quoting.

An empty field is null, whereas ``""`` is an empty string. Two formats are supported:

* Plain files, as written by other tools, may contain line breaks in quoted fields. They are not
  splittable, so each file is read by a single task. Lines end in LF or CRLF, and quoted line breaks
  are preserved. Spark's parser may drop NUL characters, and in a CRLF file a trailing CR in a last
  field with no other special characters is indistinguishable from the line ending.
* Escaped files backslash-escape line breaks, NUL, the byte order mark and the backslash itself.
  Each record is one line, so files of any size are read in parallel and strings round-trip exactly.
"""

from __future__ import annotations

import csv
import re
import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.session import resolve_hadoop_path

MALFORMED = "malformed_record"
SOURCE_FILE = "source_file"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_MAX_HEADER_BYTES = 2**16
_ESCAPE_SEQUENCES = {
    "\n": r"\n",
    "\r": r"\r",
    "\0": r"\0",
    "\N{BYTE ORDER MARK}": r"\m",
}
_ESCAPE_REPLACEMENTS = {"\\": r"\\", **_ESCAPE_SEQUENCES}
# Use \b as a placeholder for \\ so that the second backslash cannot start another escape sequence.
_UNESCAPE_REPLACEMENTS = {
    r"\\": r"\b",
    **{seq: char for char, seq in _ESCAPE_SEQUENCES.items()},
    r"\b": "\\",
}


def write_delimited(
    df: DataFrame, path: str, separator: str = ",", escaped: bool = False
) -> None:
    """Write ``df`` as delimited files to a new directory."""
    if escaped:
        string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
        df = df.withColumns(
            {
                name: _apply_replacements(name, _ESCAPE_REPLACEMENTS)
                for name in string_cols
            }
        )
    writer = df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer.csv(path, sep=separator, lineSep="\n")


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Return the full paths of the files matching a file path, directory or glob pattern."""
    return [unquote(uri) for uri in spark.read.text(path).inputFiles()]


def read_delimited(
    spark: SparkSession,
    files: Sequence[str],
    columns: Sequence[str],
    separator: str = ",",
    escaped: bool = False,
) -> DataFrame:
    """Read ``columns`` as strings, plus ``source_file``, from paths returned by ``list_files``.

    Records that do not match the schema are captured in ``malformed_record``. The read fails if
    a header does not match ``columns``.
    """

    def read_csv(paths: Sequence[str], **options: object) -> DataFrame:
        df = spark.read.options(**_CSV_OPTIONS, **options).csv(
            [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths],
            schema=StructType(
                [StructField(name, StringType()) for name in (*columns, MALFORMED)]
            ),
            sep=separator,
            columnNameOfCorruptRecord=MALFORMED,
            # Spark converts empty fields to this sentinel and the sentinel to null. The default
            # sentinel is the empty string, which would also convert "" to null.
            nullValue=uuid.uuid4().hex,
        )
        return df.withColumn(SOURCE_FILE, F.col("_metadata.file_path"))

    if escaped:
        df = read_csv(files, enforceSchema=False)
        return df.withColumns({name: _unescape_column(name) for name in columns})

    # Detect line endings here, since the parser's auto-detection also normalizes them inside quotes.
    crlf_files = {
        path
        for path in files
        if _read_validated_header(spark, path, columns, separator).endswith("\r")
    }
    lf_df, crlf_df = (
        read_csv(sorted(paths), multiLine=True, lineSep="\n")
        for paths in ({*files} - crlf_files, crlf_files)
    )
    last_col = F.col(columns[-1])
    is_unquoted = last_col.rlike(rf'\A[^"\r\n\Q{separator}\E]*\r\z')
    trimmed = F.when(
        is_unquoted, F.nullif(F.rtrim(last_col, F.lit("\r")), F.lit(""))
    ).otherwise(last_col)
    return lf_df.union(crlf_df.withColumn(columns[-1], trimmed))


def _read_validated_header(
    spark: SparkSession, path: str, columns: Sequence[str], separator: str
) -> str:
    """Return the header line up to its LF. It must match ``columns`` unless the file is empty."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    )
    stream = fs.open(hadoop_path)
    if codec := codec_factory.getCodec(hadoop_path):
        stream = codec.createInputStream(stream)
    try:
        head_bytes = bytes(stream.readNBytes(_MAX_HEADER_BYTES))
    finally:
        stream.close()
    header = head_bytes.partition(b"\n")[0].decode("utf-8-sig", "replace")
    header_cols = next(csv.reader(header.splitlines(), delimiter=separator), [])
    if head_bytes and (
        "\r" in header[:-1]
        or [*map(str.lower, header_cols)] != [*map(str.lower, columns)]
    ):
        raise ValueError(
            f"{path} does not begin with a line that names {list(columns)}."
        )
    return header


def _unescape_column(col_name: str) -> Column:
    col = F.col(col_name)
    return F.when(
        col.contains("\\"), _apply_replacements(col_name, _UNESCAPE_REPLACEMENTS)
    ).otherwise(col)


def _apply_replacements(col_name: str, replacements: Mapping[str, str]) -> Column:
    col = F.col(col_name)
    for old, new in replacements.items():
        col = F.replace(col, F.lit(old), F.lit(new))
    return col
