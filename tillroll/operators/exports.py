"""Profile and validate CSV exports with differing headers, and align their records to a common schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    format_string,
    get,
    lit,
    map_from_arrays,
    min_by,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from tillroll.functions.csv_text import extract_header, split_fields, split_records
from tillroll.functions.dates import DAY_FIRST, MONTH_FIRST, YEAR_FIRST, parse_date_as
from tillroll.functions.money import zero_if_null
from tillroll.functions.text import (
    NULL_MARKERS,
    clean_header,
    is_integer,
    is_number,
    without_marker,
)
from tillroll.operators.cleaning import REQUIRED_COLUMNS
from tillroll.operators.frames import with_columns_computed_once
from tillroll.operators.joins import KeyLookup
from tillroll.operators.ranking import first_per_group
from tillroll.sources.exports import Exports
from tillroll.workspace import checkpoint

OTHER_FIELDS = "other_fields"
# The space prevents collisions with normalised column names.
_EXCLUDED_FIELDS = "left out"


def _with_header_names(frame: DataFrame) -> DataFrame:
    """Add the ``header`` fields and their normalised ``names``; both arrays are empty for an empty file."""
    header = coalesce(split_fields(col("header_text")), array().cast("array<string>"))
    return with_columns_computed_once(
        with_columns_computed_once(frame, header=header),
        names=transform("header", clean_header),
    )


def _missing_columns() -> Column:
    return array_join(array_except(lit(list(REQUIRED_COLUMNS)), "names"), ",")


def _header_error() -> Column:
    return (
        when(size("names") == 0, "empty file")
        .when(
            _missing_columns() != "",
            concat(lit("missing columns: "), _missing_columns()),
        )
        .when(array_contains("names", ""), "a header is empty once cleaned")
        .when(
            size(array_distinct("names")) < size("names"),
            "headers collide once cleaned",
        )
    )


def _split_records(chunks: DataFrame) -> DataFrame:
    """Return one row per ``record`` with its ``fields``, the header's ``width`` and an increasing ``position``."""
    records = chunks.withColumn("width", size("names")).select(
        "*", posexplode(split_records(col("body"))).alias("at", "record")
    )
    indexed = records.withColumn("position", col("piece_start") + col("at") + 1).drop(
        "body", "at"
    )
    return with_columns_computed_once(indexed, fields=split_fields(col("record")))


def _has_extra_fields() -> Column:
    return size("fields") > col("width")


def _field_position(name: Column | str) -> Column:
    """Return the 1-based position of a normalised column name in the header, or null if it is absent."""
    position = array_position("names", name).cast("int")
    return when(position > 0, position)


def _field_at(position: Column | str) -> Column:
    return try_element_at("fields", position)


def _accepted_pieces(exports: Exports) -> DataFrame:
    return _with_header_names(exports.pieces).where(_header_error().isNull())


def describe_headers(exports: Exports) -> DataFrame:
    """Return each header field with its normalised name, any ``problem`` and whether its file is ``accepted``."""
    sorted_names = sort_array("names")
    duplicates = F.filter("ordered", lambda name, i: name == get("ordered", i - 1))
    files = with_columns_computed_once(
        _with_header_names(exports.files), ordered=sorted_names
    )
    files = with_columns_computed_once(
        files,
        repeated=duplicates,
        accepted=coalesce("problem", _header_error()).isNull(),
    )
    name = col("clean_name")
    return files.select("*", posexplode("names").alias("at", "clean_name")).select(
        exports.key,
        (col("at") + 1).cast("bigint").alias("column_no"),
        get("header", "at").alias("raw_name"),
        name,
        when(name == "", "empty")
        .when(array_contains("repeated", name), "collision")
        .alias("problem"),
        "accepted",
    )


def rejected_files(exports: Exports) -> DataFrame:
    """Return the exports that cannot be loaded, with the rejection ``reason``."""
    validated = _with_header_names(exports.files).select(
        exports.key, coalesce("problem", _header_error()).alias("reason")
    )
    return validated.where(col("reason").isNotNull())


def validate_records(
    exports: Exports,
    columns: Sequence[str],
    *,
    keep_others: bool = False,
    markers: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Extract ``columns`` by normalised name from accepted exports, as strings, flagging records with extra fields.

    Fields missing from a record or its file are null. With ``keep_others``, all remaining columns go into a map,
    which is null for files that have none. Split the result with :func:`filter_loadable` and :func:`left_out`.
    """
    requested = lit(list(columns))
    positions = transform(requested, _field_position)
    chunks = with_columns_computed_once(
        _accepted_pieces(exports),
        places=positions,
        others=array_except("names", requested),
    )
    fields = [_field_at(col("places")[i]).alias(name) for i, name in enumerate(columns)]
    if keep_others:
        values = transform(
            "others",
            lambda name: without_marker(_field_at(_field_position(name)), markers),
        )
        fields.append(
            when(size("others") > 0, map_from_arrays("others", values)).alias(
                OTHER_FIELDS
            )
        )
    reason = format_string(
        "%d fields under a header of %d", size("fields"), "width"
    ).alias("reason")
    rejection = when(_has_extra_fields(), struct("position", reason, "record")).alias(
        _EXCLUDED_FIELDS
    )
    return _split_records(chunks).select(exports.key, *fields, rejection)


def filter_loadable(validated: DataFrame) -> DataFrame:
    """Return the records from :func:`validate_records` that have no more fields than their header."""
    return validated.where(col(_EXCLUDED_FIELDS).isNull()).drop(_EXCLUDED_FIELDS)


def left_out(validated: DataFrame, key: str) -> DataFrame:
    """Return the records that :func:`validate_records` flagged for extra fields, with ``position`` and ``reason``."""
    return validated.where(col(_EXCLUDED_FIELDS).isNotNull()).select(
        key, f"`{_EXCLUDED_FIELDS}`.*"
    )


def read_aligned_records(exports: Exports, columns: Sequence[str]) -> DataFrame:
    """Return the loadable records with ``columns`` as strings, matched by normalised header name."""
    return filter_loadable(validate_records(exports, columns))


def validate_exports(exports: Exports) -> DataFrame:
    """Report each export's shape, ragged record counts, missing required columns and whether it is accepted."""
    counts = (
        _split_records(_with_header_names(exports.pieces))
        .groupBy(exports.key)
        .agg(
            count("*").alias("record_count"),
            count_if(size("fields") < col("width")).alias("short_records"),
            count_if(_has_extra_fields()).alias("long_records"),
        )
    )
    headers = _with_header_names(exports.files).select(
        exports.key,
        size("names").cast("bigint").alias("column_count"),
        _missing_columns().alias("missing_columns"),
        array_contains("names", "customer_id").alias("has_customer_id"),
        coalesce("problem", _header_error()).isNull().alias("accepted"),
    )
    return headers.join(counts, exports.key, "left").select(
        exports.key,
        "column_count",
        *(
            zero_if_null(name).alias(name)
            for name in ("record_count", "short_records", "long_records")
        ),
        "missing_columns",
        "has_customer_id",
        "accepted",
    )


def infer_export_column_types(
    exports: Exports, *, markers: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Report the type that schema inference would give each column, and count values that could lose leading zeros.

    As in libraries such as pandas, a missing value promotes an integer column to float.
    """
    records = _split_records(_with_header_names(exports.pieces)).where(
        ~_has_extra_fields()
    )
    cells = records.select(
        exports.key, "fields", explode(sequence(lit(1), "width")).alias("column_no")
    )
    value = col("value")
    type_names = ["integer", "float", "text"]
    type_index = (
        when(value.isNull(), 1)
        .when(~is_number(value), 2)
        .when(is_integer(value), 0)
        .otherwise(1)
    )
    return (
        cells.withColumn("value", without_marker(_field_at("column_no"), markers))
        .groupBy(exports.key, col("column_no").cast("bigint").alias("column_no"))
        .agg(
            get(lit(type_names), F.max(type_index)).alias("inferred_type"),
            count_if(value.isNull()).alias("null_count"),
            count_if(value.startswith("0") & value.rlike(r"\A0[0-9]++\z")).alias(
                "leading_zero_count"
            ),
        )
    )


def date_formats(
    exports: Exports,
    *,
    formats: Sequence[str] = (YEAR_FIRST, MONTH_FIRST, DAY_FIRST),
    markers: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Pick the first format that parses each export's first date, and report its parse statistics for all dates.

    Every format is tried on every date in a single pass; the first date only selects which result is reported.
    """
    has_one_date_column = size("names") - size(array_remove("names", "order_date")) == 1
    chunks = _with_header_names(exports.pieces).where(has_one_date_column)
    records = _split_records(
        with_columns_computed_once(chunks, place=_field_position("order_date"))
    )
    values = with_columns_computed_once(
        records.where(~_has_extra_fields()),
        text=without_marker(_field_at("place"), markers),
    )
    dates = {
        f"day_{i}": parse_date_as(col("text"), date_format)
        for i, date_format in enumerate(formats)
    }
    first_match_index = coalesce(
        *(when(col(name).isNotNull(), i) for i, name in enumerate(dates))
    )
    format_stats = (
        struct(
            count(name).alias("read"),
            F.min(name).alias("first"),
            F.max(name).alias("last"),
        )
        for name in dates
    )
    file_stats = (
        values.where(col("text").isNotNull())
        .withColumns(dates)
        .groupBy(exports.key)
        .agg(
            min_by(first_match_index, "position").alias("choice"),
            count("*").alias("value_count"),
            array(*format_stats).alias("results"),
        )
    )
    selected_stats = get("results", "choice")
    return file_stats.select(
        exports.key,
        get(lit(list(formats)), "choice").alias("date_format"),
        "value_count",
        (col("value_count") - zero_if_null(selected_stats["read"])).alias(
            "unreadable_count"
        ),
        selected_stats["first"].alias("first_order_date"),
        selected_stats["last"].alias("last_order_date"),
    )


def header_layouts(deliveries: DataFrame) -> DataFrame:
    """Return each normalised header layout with its file count, first and last delivery times, and any ``fault``."""
    files = _with_header_names(
        deliveries.select(
            "received_at", extract_header(col("csv_text")).alias("header_text")
        )
    )
    return files.groupBy(
        array_join("names", ",").alias("layout"), _header_error().alias("fault")
    ).agg(
        count("*").alias("file_count"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def get_latest_file_ids(deliveries: DataFrame) -> DataFrame:
    """Return the ``file_id`` of each export's latest delivery, without reading file contents."""
    latest_first = [desc("received_at"), desc("file_id")]
    return first_per_group(
        deliveries, group_by=["file_name"], order_by=latest_first
    ).select("file_id")


def classify_deliveries(deliveries: DataFrame) -> DataFrame:
    """Classify each delivery as ``load`` (the export's latest), ``duplicate`` (of the latest) or ``superseded``.

    Contents are compared by SHA-256 digest to avoid shuffling the CSV text.
    """
    digests = checkpoint(
        deliveries.select(
            "file_id", "file_name", "received_at", sha2("csv_text", 256).alias("digest")
        )
    )
    redelivered = (
        digests.groupBy("file_name")
        .agg(
            count("*").alias("deliveries"),
            F.max(struct("received_at", "file_id", "digest")).alias("latest"),
        )
        .where(col("deliveries") > 1)
    )
    current_file_id = coalesce("latest.file_id", "file_id")
    decision = (
        when(col("file_id") == current_file_id, "load")
        .when(col("digest").eqNullSafe(col("latest.digest")), "duplicate")
        .otherwise("superseded")
    )
    joined = KeyLookup(redelivered, ["file_name"], weight="deliveries").join_to(
        digests, keep_unmatched=True
    )
    return joined.select(
        "file_id",
        "file_name",
        decision.alias("decision"),
        current_file_id.alias("current_file_id"),
    )
