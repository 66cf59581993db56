"""Store web pages as WARC 1.1 records in seekable Zstandard bundles, indexed by record id.

An archive is a folder with ``bundles/*.warc.zst`` and a Parquet ``index`` of each record's bundle,
frame, offset in that frame and length. Fetching a record costs one read of the bundle's seek table
and one of its frame. Tasks write the bundles, and Spark commits the index last, so only indexed
records belong to the archive. Bundles are content-addressed, which makes writes idempotent: a
retried task writes the same file and cannot corrupt one that another attempt has indexed.

Tasks access bundles through Arrow file systems: shared disks, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import base64
import hashlib
import io
import posixpath
import re
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.batches import iter_text_chunks
from tallyhouse.llm.rows import empty_if_null
from tallyhouse.llm.seekable import SeekableReader, SeekableWriter
from tallyhouse.operators.joins import join_aggregated
from tallyhouse.session import materialize

RESPONSE, REVISIT = "response", "revisit"

# Constants defined by the WARC and HTTP standards.
_WARC_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"

_MAX_RECORDS = 100_000

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class WarcArchive:
    """Reader for the WARC archive stored in ``folder``."""

    spark: SparkSession
    folder: str

    def index(self) -> DataFrame:
        """Read the record index: ``record_id, page_id, bundle, frame, offset, length``."""
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )

    def records(self, index_df: DataFrame | None = None) -> DataFrame:
        """Read the records listed in ``index_df`` (all by default), reading each frame once.

        A revisit has an empty ``payload`` and references its response in ``refers_to_record``.
        """
        index_df = self.index() if index_df is None else index_df
        # Index rows are tiny relative to the reads they trigger, so partitions must not coalesce.
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        locations_df = index_df.select(
            "bundle", "frame", "offset", "length"
        ).repartition(num_partitions, "bundle")
        return locations_df.sortWithinPartitions(
            "bundle", "frame", "offset"
        ).mapInArrow(
            partial(_read_frames, self.folder), from_arrow_schema(_RECORD_SCHEMA)
        )

    def fetch(self, record_ids_df: DataFrame) -> DataFrame:
        """Fetch records by ``record_id``, resolving each revisit to its response's payload."""
        records_df = materialize(
            self.records(self.index().join(record_ids_df, "record_id", "left_semi"))
        )
        referenced_ids_df = records_df.select(
            F.col("refers_to_record").alias("record_id")
        )
        index_df = (
            self.index()
            .join(referenced_ids_df, "record_id", "left_semi")
            .dropDuplicates(["record_id"])
        )
        originals_df = self.records(index_df).select(
            F.col("record_id").alias("refers_to_record"),
            F.col("payload").alias("original"),
        )
        return (
            records_df.join(originals_df, "refers_to_record", "left")
            .withColumn("payload", F.coalesce("original", "payload"))
            .select(*_RECORD_SCHEMA.names)
        )

    def digests(self) -> DataFrame:
        """Return the size and SHA-1 of each record's full payload, and the page it refers to."""
        digests_df = materialize(
            self.records()
            .withColumn("payload_bytes", F.octet_length("payload").cast("long"))
            .withColumn("payload_digest", F.sha1("payload"))
            .drop("payload", "url")
        )
        digest_cols = ("payload_bytes", "payload_digest")
        is_revisit = F.col("record_type") == REVISIT
        responses_df = digests_df.where(~is_revisit)
        originals_df = responses_df.select(
            F.col("record_id").alias("refers_to_record"),
            F.col("page_id").alias("refers_to"),
            *digest_cols,
        )
        unresolved_df = digests_df.where(is_revisit).drop(*digest_cols)
        revisits_df = join_aggregated(
            unresolved_df, originals_df.distinct(), ["refers_to_record"], "left"
        )
        return responses_df.unionByName(revisits_df, allowMissingColumns=True).select(
            "page_id", *digest_cols, "record_type", "refers_to", "record_id"
        )


def write_archive(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    frame_bytes: int = 2**20,
    bundle_bytes: int = 2**26,
) -> WarcArchive:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to a new archive.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest
    id is written as a response and the others as revisits. Smaller pages are always responses. Only
    digests are grouped, so a page may have any number of duplicates, and pages are shuffled only
    when many distinct payloads are duplicated.

    Null html becomes empty, a null url becomes ``about:blank``, and a null id sorts lowest. Spaces
    and control characters in a url are percent-encoded. Duplicate rows produce duplicate records,
    other columns are ignored, and an empty input produces an empty archive.
    """
    folder = str(folder).rstrip("/")
    html = empty_if_null("html")
    records_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        html.cast("binary").alias("payload"),
        # The WARC header stores SHA-1, which is not collision-resistant enough for deduplication.
        F.unhex(F.sha2(html, 256)).alias("content"),
    ).withColumn("record_id", _record_id())
    duplicates_df = materialize(
        records_df.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url", "record_id")).alias("original"),
            F.count("*").alias("n"),
        )
        .where(F.col("n") > 1)
        .drop("n")
    )
    original = F.when(
        F.col("original.record_id") != F.col("record_id"), F.col("original")
    )
    joined_df = records_df.join(duplicates_df, "content", "left").drop("content")
    output_df = joined_df.withColumn("original", original)

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_bundles, folder, date, frame_bytes, bundle_bytes)
    output_df.mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(f"{folder}/index")
    return WarcArchive(pages_df.sparkSession, folder)


def _record_id() -> Column:
    """Derive a version 8 UUID from a page's id, url and content, so it is stable across retries."""
    digest = F.sha2(F.to_json(F.struct("page_id", "url", "content")), 256)
    return F.regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "urn:uuid:$1-$2-8$3-8$4-$5"
    )


def _write_bundles(
    folder: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_chunks(batch["payload"], frame_bytes)
    )
    pages = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    for first_page in pages:
        buffer, index_entries = io.BytesIO(), []
        writer = SeekableWriter(buffer, frame_bytes)
        for page in chain([first_page], pages):
            record = _format_record(page, date)
            frame, offset = writer.add(record)
            index_entries.append(
                (page["record_id"], page["page_id"], frame, offset, len(record))
            )
            if buffer.tell() >= bundle_bytes or len(index_entries) >= _MAX_RECORDS:
                break
        writer.finish()
        record_ids, page_ids, *location_cols = zip(*index_entries)
        bundle_names = [_write_bundle_atomically(folder, buffer.getbuffer())] * len(
            index_entries
        )
        yield pa.record_batch(
            [record_ids, page_ids, bundle_names, *location_cols], _INDEX_SCHEMA
        )


def _write_bundle_atomically(folder: str, content: memoryview) -> str:
    """Write a bundle to a hidden temp file and rename it, so readers never see a partial file."""
    file_system, bundle_dir = _resolve_bundle_folder(folder)
    bundle_name = f"{hashlib.sha256(content).hexdigest()[:32]}.warc.zst"
    temp_path = f"{bundle_dir}/.{uuid.uuid4().hex}.draft"
    file_system.create_dir(bundle_dir)
    with file_system.open_output_stream(temp_path, compression=None) as file:
        file.write(content)
    file_system.move(temp_path, f"{bundle_dir}/{bundle_name}")
    return bundle_name


def _read_frames(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, bundle_dir = _resolve_bundle_folder(folder)
    locations = chain.from_iterable(batch.to_pylist() for batch in batches)
    for bundle_name, bundle_locations in groupby(locations, itemgetter("bundle")):
        with file_system.open_input_file(f"{bundle_dir}/{bundle_name}") as file:
            reader = SeekableReader(file)
            for frame_index, frame_locations in groupby(
                bundle_locations, itemgetter("frame")
            ):
                frame = reader.frame(frame_index)
                records = (
                    frame[loc["offset"] : loc["offset"] + loc["length"]]
                    for loc in frame_locations
                )
                yield pa.RecordBatch.from_pylist(
                    list(map(_parse_record, records)), _RECORD_SCHEMA
                )


def _resolve_bundle_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve an archive's Hadoop path to an Arrow file system and bundle directory.

    Hadoop paths are not URL-encoded and use the ``s3a`` scheme for S3.
    """
    if folder.startswith("file:") or "://" not in folder:
        file_system = fs.LocalFileSystem()
        path = re.sub("^file:(//)?", "", folder)
    else:
        file_system, path = fs.FileSystem.from_uri(
            quote(re.sub("^s3a:", "s3:", folder), "/:@")
        )
    return file_system, posixpath.join(path, "bundles")


def _format_record(page: Mapping, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_url(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return _BLANK_LINE.join(["\r\n".join([_WARC_VERSION, *lines]).encode(), block, b""])


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = dict(line.partition(": ")[::2] for line in lines)
    length = int(fields.get("Content-Length", -1))
    if version != _WARC_VERSION or body[length:] != _BLANK_LINE:
        raise ValueError(f"The index points at no whole WARC record: {record[:80]!r}")
    page_id = fields.get("WARC-Page-ID")
    refers_to = fields.get("WARC-Refers-To")
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "refers_to_record": refers_to and refers_to.strip("<>"),
        "payload": body[:length].partition(_BLANK_LINE)[2],
    }


def _escape_header_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
