"""Small synthetic corpora and pure-Python reference implementations for testing the operators."""

import random
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "digest",
    "text_id",
    "block",
    "count",
    "label",
    "spans",
    "weight",
    "serial",
    "through",
    "lot",
    "code",
    "_key",
    "_slice",
    "_group",
    "___",
    "a.b",
    "N_WORDS",
    "component_id",
    "quality",
    "toxicity",
    "shard",
    "offset",
)
_SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo", "ég", "ün")


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: random.Random, n_sentences: int) -> str:
    sentences = (
        " ".join(words(rng, rng.randint(4, 14))).capitalize() + "."
        for _ in range(n_sentences)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    """Return a copy of the word list with random substitutions, deletions and insertions."""
    edited = list(original)
    for _ in range(n_edits):
        position = rng.randrange(len(edited) + 1)
        edited[position : position + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return edited


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, unusual characters, a very long text and word, and duplicate texts, rows and IDs."""
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 9)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f"),
        (4, ""),
        (5, "one"),
        (6, "ONE"),
        (7, "\x00 a\u00a0b \u2028 \U0001f600 e\u0301 İ \\ \x1c \x85"),
        (8, generate_text(rng, 6000)),
        (9, "z" * 70_000),
        (10, duplicate_text),
        (10, duplicate_text),
        (-(2**63), duplicate_text),
        (2**63 - 1, "  " + duplicate_text.replace(" ", "\t ")),
        (11, generate_text(rng, 3)),
        (11, generate_text(rng, 3)),
        (None, generate_text(rng, 4)),
        (None, None),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` rows, adding metadata columns with some nulls."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").selectExpr(
        "*",
        "elt(INT(pmod(doc_id, 3)) + 1, 'en', 'de', NULL) AS lang",
        "concat('site', nullif(pmod(doc_id, 5), 0)) AS source",
        "BIGINT(length(text)) AS n_chars",
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def assert_input_columns_preserved(
    result_df: DataFrame, output_columns: list[str]
) -> None:
    preserved_columns = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in output_columns
    ]
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    assert {
        tuple(row[name] for name in preserved_columns) for row in result_df.collect()
    } == {("mine",) * len(preserved_columns)}


def split(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def shingles(text: str | None, width: int) -> frozenset:
    tokens = [word.lower() for word in split(text)]
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def find_similar_text_pairs(
    texts: Iterable[str | None], width: int, threshold_pct: int
) -> list[tuple[str, str]]:
    shingle_sets = {
        text: shingle_set for text in texts if (shingle_set := shingles(text, width))
    }
    pairs = combinations(shingle_sets, 2)
    return [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_pct * len(shingle_sets[a] | shingle_sets[b])
    ]
