"""Split CSV files of any size into record-aligned pieces, with support for multiline fields.

Whether a line starts inside a quoted field depends on all preceding content. Each byte range is therefore first
scanned independently for its effect on the quote state. A window over the file's ranges then resolves the offset
of each range's first record, and the pieces between those offsets can be read in parallel.
"""

import codecs
import math
import re
from typing import BinaryIO

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from tillroll.sources.task_files import for_each_file, open_file
from tillroll.workspace import checkpoint, ship_module_with_tasks

ship_module_with_tasks(__name__)

PIECE_BYTES = 4 * 2**20
_PIECES_PER_TASK = 64
# Estimated cost of opening a file, as the number of bytes that could be parsed in the same time.
_OPEN_COST_BYTES = 2**17

_QUOTE_RUN = re.compile(rb'"+')
_TO_CLOSING_QUOTE = rb'(?:[^"]++|"")*+"'
_REST_OF_RECORD = re.compile(
    rb'%s[^,\n]*+(?:,(?:"%s|(?!"))[^,\n]*+)*+\n'
    % (_TO_CLOSING_QUOTE, _TO_CLOSING_QUOTE)
)


def _quote_effect(lines: bytes) -> tuple[bool, bool]:
    """Return whether ``lines`` reset the quote state to unquoted, and whether they toggle it after any last reset.

    An odd-length run of quotes at the start of a field toggles between quoted and unquoted. Anywhere else, whether
    it is a closing or a stray quote, it resets the state to unquoted, so earlier content is irrelevant.
    """
    reversed_bytes = lines[::-1]
    toggles_state = False
    for match in _QUOTE_RUN.finditer(reversed_bytes):
        if len(match[0]) % 2:
            if reversed_bytes[match.end() : match.end() + 1] not in (b",", b"\n", b""):
                return True, toggles_state
            toggles_state = not toggles_state
    return False, toggles_state


def _read_header(file: BinaryIO) -> bytes:
    line = file.readline().removeprefix(codecs.BOM_UTF8)
    while line in (b"\n", b"\r\n"):
        line = file.readline()
    lines, in_quotes = [], False
    while line:
        lines.append(line)
        resets_state, toggles_state = _quote_effect(line)
        in_quotes = (in_quotes and not resets_state) != toggles_state
        line = file.readline() if in_quotes else b""
    return re.sub(rb"\r?\n\Z", b"", b"".join(lines))


def _inspect_range(row: dict) -> dict:
    """Scan the lines starting in a byte range for UTF-8 validity, quote state changes and candidate record offsets."""
    with open_file(row["path"]) as file:
        header = _read_header(file)
        if row["range_start"] > file.tell():
            file.seek(row["range_start"] - 1)
            file.readline()
        start = file.tell()
        lines = file.read(max(row["range_end"] - start, 0))
        if lines and not lines.endswith(b"\n"):
            lines += file.readline()
    try:
        header_text, _ = header.decode(), lines.decode()
    except UnicodeDecodeError:
        return {"is_utf8": False}
    resets_state, toggles_state = _quote_effect(lines)
    record_tail = _REST_OF_RECORD.match(lines)
    return {
        "is_utf8": True,
        "header_text": header_text or None,
        "closes": resets_state,
        "switches": int(toggles_state),
        "start_if_outside": start if lines else None,
        "start_if_inside": start + record_tail.end() if record_tail else None,
    }


def _read_piece(row: dict) -> dict:
    with open_file(row["path"]) as file:
        file.seek(row["piece_start"])
        return {"body": file.read(row["piece_end"] - row["piece_start"])}


def locate_pieces(files_df: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Return a row per byte range of each file (``path``, ``size``), with the offsets of any piece starting in it."""
    total_bytes = files_df.agg(F.sum(col("size") + _OPEN_COST_BYTES)).first()[0] or 0
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(total_bytes / (PIECE_BYTES * _PIECES_PER_TASK))
    )
    range_starts = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(piece_bytes))
    ranges_df = (
        files_df.withColumn("range_start", explode(range_starts))
        .withColumn("range_end", least(col("range_start") + piece_bytes, "size"))
        .repartition(num_partitions, "path", "range_start")
    )
    inspected_df = for_each_file(
        ranges_df,
        _inspect_range,
        "is_utf8 boolean, header_text string, closes boolean, switches int, "
        "start_if_outside bigint, start_if_inside bigint",
    )

    file_window = Window.partitionBy("path")
    preceding_window = file_window.orderBy("range_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = file_window.orderBy(desc("range_start")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    toggles_at_reset = coalesce(
        F.max(when(col("closes"), col("switches_before"))).over(preceding_window),
        lit(0),
    )
    in_quotes = (col("switches_before") - toggles_at_reset) % 2 == 1
    pieces_df = (
        inspected_df.withColumn(
            "switches_before",
            coalesce(F.sum("switches").over(preceding_window), lit(0)),
        )
        .withColumn(
            "piece_start",
            when(in_quotes, col("start_if_inside")).otherwise(col("start_if_outside")),
        )
        .withColumn(
            "piece_end", coalesce(F.min("piece_start").over(following_window), "size")
        )
        .withColumn("is_utf8", bool_and("is_utf8").over(file_window))
        .select(
            *files_df.columns,
            "range_start",
            "is_utf8",
            "header_text",
            "piece_start",
            "piece_end"
        )
    )
    return checkpoint(pieces_df.repartition(num_partitions, "path", "range_start"))


def read_pieces(pieces_df: DataFrame) -> DataFrame:
    """Read each non-empty piece into a ``body`` column, skipping files that are not valid UTF-8."""
    readable_df = pieces_df.filter(
        col("is_utf8") & (col("piece_start") < col("piece_end"))
    )
    return for_each_file(readable_df, _read_piece, "body string")
