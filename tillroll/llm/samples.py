"""Bounded samples for model fitting. Rows are selected by key hash, so samples are independent of partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from tillroll.workspace import checkpoint, checkpoint_counted


def hash_fraction(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic value between 0 and 1."""
    return xxhash64(lit("lot"), *keys) / 2.0**64 + 0.5


def sample_rows(df: DataFrame, num_rows: int, limit: int, key: str) -> DataFrame:
    """Sample up to ``limit`` of the ``num_rows`` rows by unique ``key``, prefiltering to keep the shuffle small."""
    return (
        df.filter(hash_fraction(key) <= (2 * limit + 100) / max(num_rows, 1))
        .orderBy(hash_fraction(key), key)
        .limit(limit)
    )


def sample_labels(labels: DataFrame, column: str, limit: int) -> DataFrame:
    """Return up to ``limit`` rows of ``doc_id`` and ``label``, with a broadcast hint.

    Labels other than 0 and 1 are ignored. Each document's label is chosen by majority vote, with ties resolved to 1.
    """
    labels_by_doc = labels.filter(
        col("doc_id").isNotNull() & col(column).isin(0, 1)
    ).groupBy("doc_id")
    majority_df, num_rows = checkpoint_counted(
        labels_by_doc.agg((avg(column) >= 0.5).cast("int").alias("label"))
    )
    return broadcast(checkpoint(sample_rows(majority_df, num_rows, limit, "doc_id")))
