"""Queries that run each operator with its production settings on a folder of ``<name>.parquet`` tables.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``labels`` has ``doc_id``, ``quality`` and
``toxic`` for a subset of the documents; ``embeddings`` has ``vec_id`` and ``embedding``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from tillroll.llm import (
    hamming,
    jaccard,
    neighbours,
    packing,
    quality,
    sentence_pieces,
    sharding,
    substrings,
    toxicity,
)
from tillroll.llm.tokens import tokenize_into_chunks, resolve_tokenizer_path
from tillroll.llm.vectors import binary_quantize
from tillroll.sources.tables import read_table

QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.7
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and predicted label from a co-trained classifier."""
    docs = read_table(spark, folder, "documents")
    scored_df = quality.co_train(docs, read_table(spark, folder, "labels")).score(docs)
    score = col("quality")
    return scored_df.select(
        "doc_id",
        score.alias("score"),
        (score >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find five approximate nearest neighbours by cosine similarity for each vector whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 50 = 0"), k=5
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to connected components, linking those with four-word shingle Jaccard similarity >= 0.85."""
    clustered_df = jaccard.with_similarity_components(
        read_table(spark, folder, "documents"), width=4, threshold=0.85
    )
    return clustered_df.select("doc_id", "n_shingles", "component_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to slots in 16 equal-count shards along a space-filling curve over language, source and size."""
    text = coalesce("text", lit("")).cast("binary")
    metadata_df = read_table(spark, folder, "documents").select(
        "doc_id",
        "lang",
        "source",
        (length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    return sharding.assign_shards(
        metadata_df, ["lang", "source", "size"], shards=16, balance="rows"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "INT(NULL) AS grown_shard",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word spans, keeping the first. Return per-document word counts and a hash of the kept words."""
    deduped_df = substrings.remove_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text"), window=20
    )
    # Match every whitespace run except a single space, which is by far the most common case.
    kept_words = trim(
        regexp_replace(coalesce("kept_text", lit("")), r"\s(?:\s+|(?<! ))", " ")
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2(kept_words, 256).alias("kept_sha256")
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position and token id checksum."""
    docs = read_table(spark, folder, "documents")
    path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_folder)
    pieces = tokenize_into_chunks(
        docs, path, end_id=END_OF_DOCUMENT_ID, window=SEQUENCE_TOKENS
    )
    checksummed_df = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.assign_pieces_to_sequences(checksummed_df, window=SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a grammar model fitted without the labels of the ``held_out`` third."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    score = col("toxicity")
    return (
        toxicity.fit_toxicity_model(docs, labels.filter(~is_held_out))
        .score(docs.select("doc_id", "text"))
        .select(
            "doc_id",
            is_held_out.alias("held_out"),
            score.alias("score"),
            (score >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        )
    )


def encoded_documents(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and a hash of the decoded text."""
    docs = read_table(spark, folder, "documents")
    path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_folder)
    return sentence_pieces.encode(docs, path, decoded=True).selectExpr(
        "doc_id",
        "BIGINT(array_size(ids)) AS n_pieces",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def nearest_sign_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exact top ten neighbours by sign-bit Hamming distance for each vector whose id is divisible by 100."""
    codes = read_table(spark, folder, "embeddings").select(
        "vec_id", binary_quantize("embedding").alias("code")
    )
    return hamming.find_nearest_codes(codes, codes.filter("vec_id % 100 = 0"), k=10)
