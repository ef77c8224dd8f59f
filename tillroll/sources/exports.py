"""Load CSV exports from a text column or from files, split for parallel parsing."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, posexplode, when

from tillroll.functions.csv_text import strip_header, extract_header, split_chunks
from tillroll.operators.frames import (
    with_columns_computed_once,
    ensure_parallelism,
    shuffle_task_count,
)
from tillroll.sources.csv_ranges import PIECE_BYTES, locate_pieces, read_pieces
from tillroll.sources.files import HadoopFiles
from tillroll.sources.task_files import create_file, for_each_file, landing_file_name
from tillroll.workspace import checkpoint

# Text up to this size is parsed in a single task; longer text is split into pieces and repartitioned.
LONG_TEXT_BYTES = 2**20
RECORDS_PER_PIECE = 2000


@dataclass(frozen=True)
class Exports:
    """A set of CSV exports, each identified by the column ``key``.

    ``files`` has one row per export, with its ``header_text`` (null for an empty export) and the ``problem`` that
    makes it unreadable, if any. ``pieces`` holds the data: a ``body`` of complete records, the ``header_text``
    and a ``piece_start`` offset. Consecutive offsets differ by at least the earlier piece's record count.
    """

    key: str
    files: DataFrame
    pieces: DataFrame

    def union(self, other: "Exports") -> "Exports":
        return Exports(
            self.key,
            self.files.unionByName(other.files),
            self.pieces.unionByName(other.pieces),
        )


def _with_header_text(exports_df: DataFrame, text: str) -> DataFrame:
    return with_columns_computed_once(exports_df, header_text=extract_header(col(text)))


def _extract_headers(exports_df: DataFrame, key: str, text: str) -> DataFrame:
    return _with_header_text(exports_df, text).select(
        key, "header_text", lit(None).cast("string").alias("problem")
    )


def short_exports(
    exports_df: DataFrame, *, key: str = "file_id", text: str = "csv_text"
) -> Exports:
    """Load exports from a column of CSV text that is known to be short, with one piece per export."""
    pieces_df = _with_header_text(
        ensure_parallelism(exports_df.select(key, text), key), text
    ).select(
        key,
        "header_text",
        lit(0).cast("bigint").alias("piece_start"),
        strip_header(col(text)).alias("body"),
    )
    return Exports(key, _extract_headers(exports_df, key, text), pieces_df)


def exports_in_column(
    exports_df: DataFrame,
    *,
    key: str = "file_id",
    text: str = "csv_text",
    long_text_bytes: int = LONG_TEXT_BYTES,
    records_per_piece: int = RECORDS_PER_PIECE,
) -> Exports:
    """Load exports from a column of CSV text of any length, splitting long ones into pieces."""
    is_long = octet_length(text) > long_text_bytes
    unsplit_exports = short_exports(exports_df.filter(~is_long), key=key, text=text)
    chunks = posexplode(split_chunks(strip_header(col(text)), records_per_piece)).alias(
        "at", "body"
    )
    long_pieces_df = (
        _with_header_text(exports_df.filter(is_long), text)
        .select(key, "header_text", chunks)
        .select(
            key,
            "header_text",
            (col("at") * records_per_piece).alias("piece_start"),
            "body",
        )
        .repartition(shuffle_task_count(exports_df.sparkSession), key, "piece_start")
    )
    return Exports(
        key,
        _extract_headers(exports_df, key, text),
        unsplit_exports.pieces.unionByName(long_pieces_df),
    )


def exports_in_files(
    listing_df: DataFrame, *, key: str, piece_bytes: int = PIECE_BYTES
) -> Exports:
    """Load exports from the files in ``listing_df``, which must have ``path`` and ``size`` columns."""
    offsets_df = locate_pieces(listing_df.select(key, "path", "size"), piece_bytes)
    problem = when(~col("is_utf8"), "not UTF-8").alias("problem")
    files_df = offsets_df.filter(col("range_start") == 0).select(
        key, "header_text", problem
    )
    return Exports(
        key,
        files_df,
        read_pieces(offsets_df).select(key, "header_text", "piece_start", "body"),
    )


def land_exports(
    exports_df: DataFrame, folder: str, *, key: str = "file_id", text: str = "csv_text"
) -> DataFrame:
    """Write each export to ``<folder>/<key>.csv`` (an empty file if null), and return its ``path`` and ``size``."""
    root = HadoopFiles(exports_df.sparkSession, folder).make_root()

    def write_export(row: dict) -> dict:
        path = f"{root}/{landing_file_name(row[key])}"
        with create_file(path) as file:
            return {"path": path, "size": file.write(row["content"] or b"")}

    contents_df = ensure_parallelism(
        exports_df.select(key, col(text).cast("binary").alias("content")), key
    )
    return checkpoint(
        for_each_file(
            contents_df, write_export, "path string, size bigint", drops=["content"]
        )
    )


def read_uniform_csv(
    spark: SparkSession, path: str, *, multiline: bool = True
) -> DataFrame:
    """Read well-formed, optionally compressed CSV files with a common header, with all columns as strings."""
    return spark.read.csv(
        path, header=True, enforceSchema=False, escape='"', multiLine=multiline
    )
