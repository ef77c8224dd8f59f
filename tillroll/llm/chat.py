"""Reconstruct conversations from event logs and format them for training.

An event log has the columns ``conv_id``, ``turn``, ``seq``, ``kind``, ``role`` and ``text``. Within a turn, events
are applied in ``seq`` order:

- ``message`` starts a new message with the given role and text
- ``delta`` appends streamed text to the latest message
- ``edit`` replaces that message's text
- ``regenerate`` discards that message's text so that it can be streamed again
- ``delete`` marks that message as deleted

Turns are independent, so each conversation is replayed and rendered in parts of ``TURNS_PER_PART`` turns, which
distributes very large conversations across tasks. Concatenating the parts in order gives the full formatted text.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, coalesce, col, lit, pmod
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.arrays import iter_batches, iter_rows

TURNS_PER_PART = 256
# Soft limit: a part also ends after the message that pushes it over this many characters.
CHARS_PER_PART = 2**20

_PART_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.struct({"first_turn": pa.int64(), "number": pa.int64()}),
        "n_turns": pa.int64(),
        "formatted": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)

_OPEN, _SAYS, _CLOSE = "### ", ": ", "</turn>\n"
# Roles that are capitalised in turn headings.
_ROLE_TO_TITLE = {
    "system": "System",
    "user": "User",
    "assistant": "Assistant",
    "tool": "Tool",
}
_TITLE_TO_ROLE = {title: role for role, title in _ROLE_TO_TITLE.items()}
_TEXT_ESCAPE_PATTERN = re.compile(r"\\|(?<=#)#|(?<=<)/(?=turn>)")
_ROLE_ESCAPE_PATTERN = re.compile(rf"{_TEXT_ESCAPE_PATTERN.pattern}|:|^[A-Z]")
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_HEADING_PATTERN = re.compile(rf"{_OPEN}((?:[^\\:]|\\.)*+){_SAYS}", re.DOTALL)


def escape(text: str) -> str:
    """Escape turn delimiters by doubling backslashes and inserting one inside each ``##`` and ``</turn>``."""
    return _TEXT_ESCAPE_PATTERN.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn in a formatted part."""
    for turn in formatted.split(_CLOSE)[:-1]:
        heading = _HEADING_PATTERN.match(turn)
        yield _TITLE_TO_ROLE.get(heading[1]) or unescape(heading[1]), unescape(
            turn[heading.end() :]
        )


@dataclass
class _Message:
    role: str
    chunks: list[str]
    withdrawn: bool = False


def _replay_turn_events(events: Iterable[tuple[str, str, str]]) -> Iterator[_Message]:
    """Apply one turn's (kind, role, text) events and yield the final messages."""
    latest = None
    for kind, role, text in events:
        if kind == "message" or latest is None:
            if latest and not latest.withdrawn:
                yield latest
            latest = _Message(role, [])
        if kind == "delete":
            latest.withdrawn = True
        elif kind == "delta":
            latest.chunks.append(text)
        else:
            latest.chunks, latest.withdrawn = [text], False
    if latest and not latest.withdrawn:
        yield latest


def _render_parts(
    messages: Iterable[_Message], trained_roles: frozenset[str]
) -> Iterator[tuple[int, str, list]]:
    """Render messages into parts and yield the turn count, text and loss spans of each part."""
    turns, spans, offset = [], [], 0
    for message in messages:
        heading = (
            _OPEN
            + (
                _ROLE_TO_TITLE.get(message.role)
                or _ROLE_ESCAPE_PATTERN.sub(r"\\\g<0>", message.role)
            )
            + _SAYS
        )
        content = escape("".join(message.chunks))
        if message.role in trained_roles:
            spans.append((offset + len(heading), offset + len(heading) + len(content)))
        turns.append(heading + content + _CLOSE)
        offset += len(turns[-1])
        if offset > CHARS_PER_PART:
            yield len(turns), "".join(turns), spans
            turns, spans, offset = [], [], 0
    if turns:
        yield len(turns), "".join(turns), spans


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert completed turns (``conv_id``, ``turn``, ``role``, ``text``) to one ``message`` event per row."""
    return turns.selectExpr(
        "conv_id", "turn", "BIGINT(NULL) AS seq", "'message' AS kind", "role", "text"
    )


def format_conversations(
    events: DataFrame, *, trained_roles: Iterable[str] = ("assistant",)
) -> DataFrame:
    """Return one row per conversation part: ``conv_id``, ``part``, ``n_turns``, ``formatted``, ``loss_spans``.

    Each turn is rendered as ``### Role: text</turn>`` followed by a newline. Loss spans cover the escaped text of
    ``trained_roles``, as code point offsets ``[start, end)``. Sort by ``part`` to reassemble a conversation.

    Identical events with the same ``seq`` are deduplicated, unless ``seq`` is null. Ties are broken by kind, in the
    order listed in the module docstring, then by role and text. Null texts and roles are treated as empty, a null
    turn or ``seq`` sorts first, rows with a null ``conv_id`` form one conversation, and unknown kinds are ignored.
    An event with no preceding message in its turn starts one. Long texts are never split or truncated. Other columns
    are ignored, and empty input returns no rows.
    """
    kinds = ["message", "delta", "edit", "regenerate", "delete"]
    trained_role_set = frozenset(trained_roles)

    def deduplicate_events(rows: Iterable[tuple]) -> Iterator[tuple[str, str, str]]:
        for (seq, *event), duplicates in groupby(rows, itemgetter(3, 4, 5, 6)):
            yield from [event] if seq is not None else (event for _ in duplicates)

    def iter_parts(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (conv_id, first_turn), group in groupby(rows, itemgetter(0, 1)):
            messages = (
                message
                for _, turn in groupby(group, itemgetter(2))
                for message in _replay_turn_events(deduplicate_events(turn))
            )
            for part_number, rendered in enumerate(
                _render_parts(messages, trained_role_set)
            ):
                yield conv_id, (first_turn, part_number), *rendered

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return iter_batches(iter_parts(iter_rows(batches)), _PART_SCHEMA)

    turn = col("turn").cast("long")
    valid_events = events.where(col("kind").isin(kinds)).select(
        col("conv_id").cast("long"),
        (turn - pmod(turn, lit(TURNS_PER_PART))).alias("first_turn"),
        turn,
        col("seq").cast("long"),
        "kind",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    sort_keys = [
        "conv_id",
        "turn",
        "seq",
        array_position(lit(kinds), col("kind")),
        "role",
        "text",
    ]
    sorted_events = valid_events.repartition(
        "conv_id", "first_turn"
    ).sortWithinPartitions(*sort_keys)
    return sorted_events.mapInArrow(format_partition, from_arrow_schema(_PART_SCHEMA))
