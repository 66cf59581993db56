"""Tests for chat layouts and formatting. All chat turns defined here are synthetic."""

import hashlib
import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.chat_format import (
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
)
from tallyhouse.llm.chat_layouts import (
    LAYOUTS,
    ChatLayout,
    MessageTurns,
    count_unmapped_schemas,
    with_turns,
)
from tests.llm.support import EDGE_CASE_TEXTS, write_corpus
from tests.support import assert_rows, frame, load, get_physical_plan, records

ASK = ("user", "Hi?")
REPLY = ("assistant", "Hello.")
RULE = ("system", "Be brief.")
CONTENT_PARTS = [{"type": "text", "text": "Hel"}, {"type": "text", "text": "lo."}]
CASES = [
    ({"role": "user", "text": "Hi?", "id": 4}, "turn", [ASK]),
    ({"text": None, "role": None}, "turn", [("", "")]),
    (
        {"messages": [{"content": "Hi?", "role": "user", "name": "x"}]},
        "messages",
        [ASK],
    ),
    (
        {"messages": [{"role": "assistant", "content": CONTENT_PARTS}]},
        "message_parts",
        [REPLY],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi?"},
                {"from": "tool", "value": "7"},
            ]
        },
        "speakers",
        [ASK, ("tool", "7")],
    ),
    (
        {"instruction": "Hi?", "input": "", "output": "Hello."},
        "instruction",
        [ASK, REPLY],
    ),
    (
        {"instruction": "Hi?", "output": "Hello.", "meta": {"input": 1}},
        "instruction",
        [ASK, REPLY],
    ),
    (
        {"system": "Be brief.", "prompt": "Hi?", "completion": "Hello."},
        "prompt",
        [RULE, ASK, REPLY],
    ),
    (
        {"context": "A", "question": "B", "answer": "Hello."},
        "question",
        [("user", "A\n\nB"), REPLY],
    ),
    ({"prompt": "Hi?"}, None, None),
    ({"log": {"lines": [{"by": {"name": "user"}, "said": "Hi?"}]}}, None, None),
    ([1, 2], None, None),
    (None, None, None),
]


@pytest.fixture(scope="module")
def mixed(spark):
    rows = [(i, json.dumps(case[0]), "clash", "kept") for i, case in enumerate(CASES)]
    return frame(spark, rows, "turn long, json string, layout string, record string")


def to_role_text_pairs(turns):
    return turns and [(turn["role"], turn["text"]) for turn in turns]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_detects_layout_from_schema_fingerprint(mixed):
    rows = records(with_turns(mixed, F.try_parse_json("json")).orderBy("turn"))
    assert [(row["layout"], to_role_text_pairs(row["turns"])) for row in rows] == [
        case[1:] for case in CASES
    ]
    assert rows[0]["fingerprint"] == rows[1]["fingerprint"] != rows[2]["fingerprint"]
    assert {row["record"] for row in rows} == {"kept"}


def test_unmapped_records_are_reported_until_a_layout_is_declared(mixed):
    record_col = F.try_parse_json("json")
    assert ["log.lines[].by.name", "log.lines[].said"] in [
        row.paths for row in count_unmapped_schemas(mixed, record_col).collect()
    ]
    log_layout = ChatLayout("log", (MessageTurns("log.lines", "by.name", "said"),))
    mapped_df = with_turns(
        mixed.filter("turn >= 9"), record_col, [*LAYOUTS, log_layout]
    )
    result = format_conversations(mapped_df, key="record").first()
    assert (result.formatted, result.unmapped_records) == (
        "<turn>user\nHi?</turn>\n",
        3,
    )
    with pytest.raises(ValueError, match="both claim"):
        with_turns(
            mixed, record_col, [log_layout, ChatLayout("twin", log_layout.parts)]
        )


def test_escapes_turn_delimiters_and_limits_loss_to_assistant_text(spark, tmp_path):
    rows = [(1, 1, "assistant", "a\\</turn>"), (1, 0, "user", "<turn>é")]
    result = queries.formatted_conversations(
        spark, write_corpus(tmp_path, conversations=rows)
    ).first()
    assert (
        result.formatted == "<turn>user\n\\1é</turn>\n<turn>assistant\na\\0\\2</turn>\n"
    )
    assert result.loss_mask == "0" * 38 + "1" * 5 + "0" * 8


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_end|>")]
)
def test_formatted_conversations_round_trip(spark, sample_dir, tmp_path, template):
    rng = random.Random(1)
    fragments = [
        "\\",
        "0",
        "1",
        "3",
        "\n",
        "<",
        ">",
        "turn",
        "🙂",
        template.opening,
        template.closing,
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(300)
    ]
    roles = ["assistant", "assistant", "user", None, "odd\n\\3</turn>"]
    rows = [tuple(row.values()) for row in load(sample_dir, "conversations")]
    rows += [
        (-(i % 40) or None, i, rng.choice(roles), text) for i, text in enumerate(texts)
    ]
    rows += [rows[1], (0, None, "assistant", "long " * 100_000)]

    turns_by_conv_id = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1])
    ):
        turns_by_conv_id[conv_id].append((role or "", text or ""))
    expected = []
    for conv_id, turns in turns_by_conv_id.items():
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )

    data_dir = write_corpus(tmp_path, conversations=rows)
    digests = compute_conversation_digests(
        queries.formatted_conversations(spark, data_dir, template), template
    )
    assert_rows(digests.drop("formatted_chars"), expected)
    assert "Python" not in get_physical_plan(digests)


def test_loss_text_extracts_characters_selected_by_mask(spark):
    rng, rows = random.Random(5), []
    for length in (0, 1, 1023, 1024, 1025, 9000):
        for max_run_length in (1, 3, 3000):
            text = "".join(rng.choices("a0é漢🙂\n\r\x85 ", k=length))
            runs = (rng.choice("01") * rng.randint(1, max_run_length) for _ in text)
            rows.append((len(rows), text, "".join(runs)[:length]))
    expected = [
        (row_id, "".join(char for char, mask_bit in zip(text, mask) if mask_bit == "1"))
        for row_id, text, mask in rows
    ]
    df = frame(
        spark, [*rows, (-1, None, None)], "id long, formatted string, loss_mask string"
    )
    assert_rows(df.select("id", ChatTemplate().loss_text()), [*expected, (-1, None)])
