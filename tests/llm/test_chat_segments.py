from itertools import groupby
from operator import attrgetter

from pyspark.sql import functions as F

from tallyhouse.llm.chat_format import format_conversations, format_segments
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_rows, frame

RECORD_SCHEMA = "conv_id long, turn long, turns array<struct<role: string, text: string>>, segment string"


def test_segments_are_bounded_and_concatenate_to_full_conversation(spark, small_slices):
    # These turns are synthetic test data.
    exchanges = [
        [("assistant", f"reply {i} </turn>"), ("user", "go on")] for i in range(90)
    ]
    rows = [
        (conv_id, i // 2, turns, "clash")
        for conv_id in (1, None)
        for i, turns in enumerate(exchanges)
    ]
    rows += [(2, None, [("assistant", text or "")], None) for text in EDGE_CASE_TEXTS]
    rows += [(1, 7, None, None), (3, 0, None, None), *rows[:3]]
    df = frame(spark, rows, RECORD_SCHEMA)

    segments = (
        format_segments(df, segment_chars=300).orderBy("conv_id", "segment").collect()
    )
    assert max(len(row.formatted) for row in segments) < 500
    reassembled = []
    for conv_id, conv_segments in groupby(segments, attrgetter("conv_id")):
        _, segment_ids, texts, masks, unmapped_counts = zip(*conv_segments)
        assert segment_ids[0] == 0
        reassembled.append(
            (conv_id, "".join(texts), "".join(masks), sum(unmapped_counts))
        )
    assert_rows(format_conversations(df), reassembled)
    assert format_segments(df.filter(F.lit(False))).isEmpty()
