"""Tests for replaying chat event logs into final messages and round-tripping formatted text. All turns are synthetic."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import with_conflicting_columns
from tillroll.llm import chat

EVENTS_SCHEMA = (
    "conv_id long, turn long, seq long, kind string, role string, text string"
)
FRAGMENTS = [
    "\\",
    "#",
    "### ",
    "User",
    "Assistant",
    ": ",
    "<",
    "/turn>",
    "</turn>\n",
    "\n",
    "😀",
]
EDGE_CASE_TEXT = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def parse_conversations(formatted_df) -> dict[int, list[tuple[str, str]]]:
    turns_by_conv_id = {}
    for part in formatted_df.orderBy("part").collect():
        part_turns = list(chat.parse_turns(part["formatted"]))
        loss_texts = [
            chat.unescape(part["formatted"][start:end])
            for start, end in part["loss_spans"]
        ]
        assert part["n_turns"] == len(part_turns) and loss_texts == [
            text for role, text in part_turns if role == "assistant"
        ]
        turns_by_conv_id.setdefault(part["conv_id"], []).extend(part_turns)
    return turns_by_conv_id


@given(st.lists(st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT), min_size=1, max_size=3))
@settings(deadline=None, database=None, max_examples=300)
def test_escaping_prevents_turn_injection(turns):
    ((_, formatted, _),) = chat._render_parts(
        (chat._Message(role, [text]) for role, text in turns), frozenset()
    )
    assert list(chat.parse_turns(formatted)) == turns
    assert formatted.count("###") == formatted.count("</turn>") == len(turns)


def test_applies_deltas_edits_and_regenerations_in_sequence_order(spark):
    events = [
        (0, "message", "user", "Waht is two and two?"),
        (1, "message", "assistant", ""),
        (1, "delta", None, "Five"),
        (0, "edit", None, "What is two and two?"),
        (1, "regenerate", None, None),
        (1, "delta", None, "Fo"),
        (1, "typing", None, "ignored"),
        (1, "delta", None, "ur #"),
        (1, "delta", None, "#"),
        (1, "delta", None, "#"),
        (2, "message", "user", "Never mind."),
        (2, "delete", None, None),
    ]
    rows = [(1, turn, seq, *event) for seq, (turn, *event) in enumerate(events)] * 2
    random.Random(0).shuffle(rows)
    (part,) = chat.format_conversations(
        spark.createDataFrame(rows, EVENTS_SCHEMA)
    ).collect()
    assert (
        part["formatted"]
        == "### User: What is two and two?</turn>\n### Assistant: Four #\\#\\#</turn>\n"
    )
    assert [part["formatted"][start:end] for start, end in part["loss_spans"]] == [
        "Four #\\#\\#"
    ]


def test_splits_long_conversation_into_parts(spark):
    turns = [
        ("assistant" if turn % 2 else "user", f"text {turn}") for turn in range(2000)
    ]
    rows = [(1, turn - 5, *message) for turn, message in enumerate(turns)]
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    formatted_df = chat.format_conversations(chat.turns_to_events(turns_df))
    assert formatted_df.count() == 9 and parse_conversations(formatted_df) == {1: turns}


def test_handles_edge_case_rows(spark):
    long_text = "#\\" * chat.CHARS_PER_PART
    rows = [
        (None, 0, None, "message", "user", "no conversation"),
        (1, 0, None, "message", "user", "twice"),
        (1, 0, None, "message", "user", "twice"),
        (1, 0, None, "message", "assistant", long_text),
        (1, None, None, "message", None, None),
        (2, 0, 7, "delta", "assistant", "b"),
        (2, 0, 7, "delta", "assistant", "a"),
        (2, -(2**63), 1, "message", "user", "first"),
        (3, 0, 0, None, "user", "no kind"),
    ]
    assert parse_conversations(
        chat.format_conversations(
            with_conflicting_columns(spark.createDataFrame(rows, EVENTS_SCHEMA))
        )
    ) == {
        None: [("user", "no conversation")],
        1: [("", ""), ("assistant", long_text), ("user", "twice"), ("user", "twice")],
        2: [("user", "first"), ("assistant", "ab")],
    }
