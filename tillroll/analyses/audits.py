"""Data quality audits of typed order lines: duplicates, incorrect or misspelt labels and price outliers."""

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    first,
    lower,
    min_by,
    pandas_udf,
    struct,
    trim,
    when,
)

from tillroll.analyses.measures import filter_not_null, aggregate_lines
from tillroll.functions.money import as_double
from tillroll.operators.joins import HOT_KEYS, KeyLookup, fits_broadcast
from tillroll.operators.ordering import sort_key
from tillroll.operators.quantiles import exact_quantiles
from tillroll.operators.repeats import distinct_rows_with_counts
from tillroll.workspace import checkpoint

LABEL_COLUMNS = (
    "ship_mode",
    "segment",
    "city",
    "region",
    "category",
    "sub_category",
    "product_id",
)


def repeated_lines(lines: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return duplicated line ids and the columns in which their rows differ.

    ``distinct_lines`` is ``lines.distinct()``; it is passed in because callers already materialize it.
    """
    id_counts = distinct_rows_with_counts(
        filter_not_null(lines, "line_id").select("line_id"), "copies"
    )
    duplicate_ids = KeyLookup(
        id_counts.where(col("copies") > 1), ["line_id"], weight="copies"
    )

    def name_if_differing(name: str) -> Column:
        # Wrap the column in a struct so that min and max do not skip nulls.
        return when(F.min(struct(name)) != F.max(struct(name)), name)

    return (
        duplicate_ids.join_to(distinct_lines)
        .groupBy("line_id", "copies")
        .agg(
            count("*").alias("variants"),
            concat_ws(",", *map(name_if_differing, lines.columns)).alias(
                "differing_columns"
            ),
        )
    )


def _normalize_label(spelling: Column) -> Column:
    @pandas_udf("string")
    def normalize_nfc(spellings: pd.Series) -> pd.Series:
        return spellings.map(
            lambda text: unicodedata.normalize("NFC", text), na_action="ignore"
        )

    return lower(trim(normalize_nfc(spelling)))


def _count_spellings(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    labels = lines.unpivot([], list(columns), "column_name", "spelling")
    # Spark has no built-in Unicode normalization. Aggregate first so the UDF runs once per distinct spelling.
    return checkpoint(
        filter_not_null(labels, "spelling")
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("line_count"))
        .withColumn("form", _normalize_label(col("spelling")))
    )


def find_spelling_variants(
    lines: DataFrame, *, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Return labels that differ only in case, padding or Unicode form, each with its most common spelling."""
    return _select_variants(_count_spellings(lines, columns))


def _select_variants(spellings: DataFrame, how: str = "inner") -> DataFrame:
    variant_groups = (
        spellings.groupBy("column_name", "form")
        .agg(
            count("*").alias("spellings"),
            min_by("spelling", sort_key(-col("line_count"), "spelling")).alias(
                "preferred"
            ),
        )
        .where(col("spellings") > 1)
    )
    variants = spellings.join(variant_groups, ["column_name", "form"], how)
    return variants.select("column_name", "spelling", "line_count", "preferred")


def with_preferred_spellings(
    lines: DataFrame, *, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Replace each label variant (see :func:`find_spelling_variants`) with its most common spelling."""
    # Include hot keys in the lookup even if they need no correction, so that the join avoids shuffling their rows.
    is_misspelt = col("spelling") != col("preferred")
    is_hot = col("line_count") > lines.count() // HOT_KEYS
    mappings = checkpoint(
        _select_variants(_count_spellings(lines, columns), "left").where(
            is_misspelt | is_hot
        )
    )
    for name in columns:
        column_mappings = mappings.where(col("column_name") == name).select(
            "spelling", "line_count", "preferred"
        )
        misspelt_count = count_if(col(name) != col("_preferred"))
        lookup = KeyLookup(
            column_mappings.toDF(name, "_lines", "_preferred"),
            [name],
            weight="_lines",
            wrong=misspelt_count,
        )
        if lookup.measured["wrong"]:
            joined = lookup.join_to(lines, keep_unmatched=True)
            lines = joined.withColumn(name, coalesce("_preferred", name)).select(
                lines.columns
            )
            # A non-broadcast join reads its input twice; checkpoint so the plan does not double with every column.
            lines = (
                lines if fits_broadcast(lookup.measured["size"]) else checkpoint(lines)
            )
    return lines


def find_misclassified_products(
    orders: DataFrame, *, group: str = "category"
) -> DataFrame:
    """Return sales recorded under a group other than the product's most common one.

    Spellings that differ only in case, padding or Unicode form are counted as one group. The most common group is
    reported in its most common spelling.
    """
    totals = checkpoint(
        aggregate_lines(
            filter_not_null(orders, "product_id", group), "product_id", group
        )
    )
    normalized_labels = (
        totals.groupBy(group).count().withColumn("form", _normalize_label(col(group)))
    )
    frequency_window = Window.partitionBy("product_id").orderBy(
        desc("votes"), "form", desc("lines"), group
    )
    return (
        KeyLookup(normalized_labels, [group], weight="count")
        .join_to(totals)
        .repartition("product_id")
        .withColumn(
            "votes", F.sum("lines").over(Window.partitionBy("product_id", "form"))
        )
        .withColumn("usual", first(struct("form", group)).over(frequency_window))
        .where(col("form") != col("usual.form"))
        .select(
            "product_id",
            group,
            col("usual")[group].alias(f"usual_{group}"),
            col("lines").alias("line_count"),
            as_double("sales").alias("total_sales"),
        )
    )


def price_outliers(lines: DataFrame, *, factor: int = 3) -> DataFrame:
    """Return lines whose list price is more than ``factor`` times above or below their product's exact median."""
    priced_lines = filter_not_null(lines, "product_id").where(col("list_price") > 0)
    price_stats = exact_quantiles(
        priced_lines.groupBy("product_id", "list_price").agg(count("*").alias("lines")),
        {"median": 0.5},
        value="list_price",
        weight="lines",
        group_by=["product_id"],
        beside=[
            F.sum("lines").alias("lines"),
            F.min("list_price").alias("lowest"),
            F.max("list_price").alias("highest"),
        ],
    )

    def is_outlier(price_col: str) -> Column:
        return (col(price_col) > col("median") * factor) | (
            col(price_col) * factor < col("median")
        )

    affected = price_stats.where(is_outlier("lowest") | is_outlier("highest")).select(
        "product_id", "median", "lines"
    )
    return (
        KeyLookup(affected, ["product_id"], weight="lines")
        .join_to(priced_lines)
        .where(is_outlier("list_price"))
        .select(
            "line_id",
            "product_id",
            "list_price",
            as_double("median").alias("median_price"),
        )
    )
