import io
import re

import pytest
import zstandard

from tallyhouse.llm import queries
from tallyhouse.llm.seekable import SeekableReader, SeekableWriter
from tallyhouse.llm.warc import write_archive
from tests.llm.support import EDGE_CASE_TEXTS, run_sql_file, write_corpus
from tests.support import assert_rows, frame, load, records

# Synthetic pages; some payloads contain WARC syntax.
COMMON_HTML = "<p>é</p>" * 200
HTML_SAMPLES = [
    *EDGE_CASE_TEXTS,
    "\r\n\r\nWARC/1.1\r\n\r\n",
    "x" * 999,
    "é" * 500,
    "long " * 300_000,
    COMMON_HTML,
] * 3
PAGES = [(n, f"http://example.org/{n}", html) for n, html in enumerate(HTML_SAMPLES)]


def build_bundle(payloads, frame_bytes):
    buffer = io.BytesIO()
    writer = SeekableWriter(buffer, frame_bytes)
    locations = [writer.add(payload) for payload in payloads]
    writer.finish()
    return buffer.getvalue(), locations


def decompress_bundle(bundle):
    return (
        zstandard.ZstdDecompressor()
        .stream_reader(bundle, read_across_frames=True)
        .read()
    )


def test_bundle_is_valid_zstandard_with_independent_frames():
    payloads = [bytes([n]) * size for n, size in enumerate([10, 30, 500, 1, 99, 40])]
    bundle, locations = build_bundle(payloads, frame_bytes=100)
    assert locations == [(0, 0), (0, 10), (1, 0), (2, 0), (2, 1), (3, 0)]
    assert bundle[-9:] == b"\x04\0\0\0\0\xb1\xea\x92\x8f"
    assert decompress_bundle(bundle) == b"".join(payloads)

    # Corrupt the first frame to check that later frames remain readable.
    reader = SeekableReader(
        io.BytesIO(bundle[:12] + bytes([bundle[12] ^ 1]) + bundle[13:])
    )
    assert len(reader) == 4 and reader.frame(2) == payloads[3] + payloads[4]
    with pytest.raises(zstandard.ZstdError):
        reader.frame(0)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(io.BytesIO(bundle[:-1]))


def test_archived_pages_matches_reference_sql(spark, sample_dir, tmp_path):
    sample_rows = [
        (1000 + row["page_id"], row["url"], row["html"])
        for row in load(sample_dir, "pages")
    ]
    data_dir = write_corpus(tmp_path, pages=PAGES + sample_rows)
    result = queries.archived_pages(spark, data_dir).drop("record_id")
    assert_rows(result, run_sql_file("page_payload_digests", data_dir))


def test_fetches_records_by_id_across_bundles(spark, tmp_path):
    edge_cases = [
        (None, None, COMMON_HTML),
        (-1, "a b\r\nWARC-Type: forged", "x"),
        PAGES[-1],
    ]
    pages = frame(
        spark, PAGES + edge_cases, "page_id long, url string, html string, payload int"
    )
    archive = write_archive(
        pages, f"file:{tmp_path}/a b", frame_bytes=2000, bundle_bytes=1500
    )
    bundles = list(tmp_path.glob("a b/bundles/*"))
    decompressed = b"".join(
        decompress_bundle(bundle.read_bytes()) for bundle in bundles
    )
    assert len(bundles) > 2
    assert len(re.findall(rb"\nWARC-Type: ", decompressed)) == len(PAGES + edge_cases)
    assert decompressed.count(COMMON_HTML.encode()) == 2

    requested_df = archive.index().filter(
        "page_id % 2 = 0 OR page_id IS NULL OR page_id < 0"
    )
    fetched = records(archive.fetch(requested_df.select("record_id")))
    expected = [(n, url, html or "") for n, url, html in [*PAGES[::2], PAGES[-1]]]
    expected += [
        (None, "about:blank", COMMON_HTML),
        (-1, "a%20b%0D%0AWARC-Type:%20forged", "x"),
    ]
    assert_rows(
        [(row["page_id"], row["url"], row["payload"].decode()) for row in fetched],
        expected,
    )
    with pytest.raises(Exception, match="already exists"):
        write_archive(pages, archive.folder)
