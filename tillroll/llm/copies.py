"""Deduplicate a corpus by text, so that downstream steps never process exact duplicates."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    unhex,
)

from tillroll.llm.scratch import Scratch

# Target text size per block. A task holds one block in memory at a time.
BLOCK_BYTES = 3 * 2**20


def text_digest() -> Column:
    """Return the SHA-256 digest of the ``text`` column, treating null as an empty string."""
    return unhex(sha2(coalesce("text", lit("")), 256))


@dataclass(frozen=True)
class DistinctTexts:
    """Two materialised tables with one row per distinct text, and the total text ``size`` in bytes.

    ``catalogue`` has ``text_id``, ``digest``, the number of ``copies`` and their minimum id as ``first_id``.
    ``texts`` has ``text_id``, ``text`` and a ``block`` number. ``text_id`` increases with ``first_id``, nulls last.
    """

    catalogue: DataFrame
    texts: DataFrame
    size: int


def deduplicate_texts(docs: DataFrame, scratch: Scratch) -> DistinctTexts:
    """Assign ids to the distinct texts in ``docs`` and store them. Each task deduplicates before the shuffle."""
    hashed_docs = docs.select(
        "doc_id", text_digest().alias("digest"), coalesce("text", lit("")).alias("text")
    )
    catalogue, metrics = scratch.store_measured(
        hashed_docs.groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            F.max(octet_length("text")).alias("bytes"),
        )
        .orderBy(asc_nulls_last("first_id"), "digest")
        .withColumn("text_id", monotonically_increasing_id()),
        size=F.sum("bytes"),
    )
    total_bytes = metrics["size"] or 0

    # Using the shuffle's hash and a multiple of its partition count keeps each block in one file without reshuffling.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = num_partitions * (total_bytes // (num_partitions * BLOCK_BYTES) + 1)
    texts = (
        hashed_docs.select("digest", "text")
        .dropDuplicates(["digest"])
        .join(catalogue, "digest")
        .select(
            pmod(F.hash("digest"), lit(num_blocks)).cast("long").alias("block"),
            "text_id",
            "text",
        )
        .sortWithinPartitions("block", "text_id")
    )
    return DistinctTexts(catalogue, scratch.store(texts), total_bytes)
