"""Turn raw documents into packed training sequences: filter by quality and toxicity, deduplicate, and pack.

Each stage takes the Spark session, the previous stage's output, and the table directory. Every stage except the last
preserves the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tillroll.llm import jaccard, packing, quality, substrings, toxicity
from tillroll.llm.columns import unwrap_row, wrap_row
from tillroll.llm.queries import (
    END_OF_DOCUMENT_ID,
    QUALITY_THRESHOLD,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    TOXICITY_THRESHOLD,
)
from tillroll.llm.scratch import SMALL_ARROW_BATCH_CONF, Scratch
from tillroll.llm.tokens import resolve_tokenizer_path
from tillroll.sources.tables import read_table


def _wrap_inputs(docs: DataFrame, *column_names: str) -> DataFrame:
    """Select the given columns plus the full row as a struct, so operator outputs cannot overwrite input columns.

    Small Arrow batches stay enabled on the session because text only reaches Python when the caller writes the result.
    """
    docs.sparkSession.conf.set(*SMALL_ARROW_BATCH_CONF)
    return wrap_row(docs, **{name: col(name) for name in column_names})


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose co-trained quality score meets the threshold. Documents with no words are dropped."""
    model = quality.co_train(docs, read_table(spark, sf_dir, "labels"))
    scored_df = model.score(
        _wrap_inputs(docs, "text", *model.metadata.amounts, *model.metadata.categories)
    )
    return unwrap_row(scored_df.filter(col("quality") >= QUALITY_THRESHOLD), [])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the grammar-based model scores below the toxicity threshold."""
    scored_df = toxicity.fit_toxicity_model(
        docs, read_table(spark, sf_dir, "labels")
    ).score(_wrap_inputs(docs, "text"))
    return unwrap_row(scored_df.filter(col("toxicity") < TOXICITY_THRESHOLD), [])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard similarity of at least 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence. Drop documents that lose every word."""
    deduped_df = substrings.remove_repeats(
        _wrap_inputs(docs, "doc_id", "text"), window=50
    )
    n_chars = length("kept_text").cast(docs.schema["n_chars"].dataType)
    updated_row = (
        col("row").withField("text", col("kept_text")).withField("n_chars", n_chars)
    )
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return unwrap_row(
        filtered_df.select(
            when(col("n_removed") > 0, updated_row).otherwise(col("row")).alias("row")
        ),
        [],
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into padded sequences of token IDs."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    return packing.pack_documents(
        docs, tokenizer_path, end_id=END_OF_DOCUMENT_ID, window=SEQUENCE_TOKENS
    )


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (final_name, final_stage) = STAGES
    with Scratch(spark, "stages") as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return Scratch(spark, final_name).store(final_stage(spark, docs, sf_dir))
