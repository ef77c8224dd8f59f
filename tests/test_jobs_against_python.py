"""Compare the CSV and archive jobs, which cannot be expressed in SQL, with a pure Python reference."""

import re
from collections import defaultdict

import pytest

from tests import plain_python as plain
from tests.compare import assert_rows
from tillroll.plans import quality, sql, streams


@pytest.fixture(params=["delivered", "awkward", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def exports(folder) -> dict[int, plain.ParsedExport]:
    return {
        row["file_id"]: plain.ParsedExport(row["csv_text"])
        for row in plain.read_table_rows(folder, "order_files")
    }


@pytest.fixture
def archives(folder) -> dict[int, bytes | None]:
    return {
        row["archive_id"]: row["zip_bytes"]
        for row in plain.read_table_rows(folder, "order_archives")
    }


def test_stream_load_csv_files(spark, folder, exports):
    expected = [
        (
            file_id,
            len(orders),
            sum(order[2] is not None for order in orders),
            float(sum(order[-2] or 0 for order in orders)),
            float(sum(order[-1] or 0 for order in orders)),
        )
        for file_id, export in exports.items()
        if (orders := export.orders())
    ]
    assert_rows(streams.stream_load_csv_files(spark, folder), expected)


def test_normalise_headers(spark, folder, exports):
    expected = [
        (
            file_id,
            index + 1,
            raw,
            name,
            (
                "empty"
                if not name
                else "collision" if export.names.count(name) > 1 else None
            ),
        )
        for file_id, export in exports.items()
        for index, (raw, name) in enumerate(zip(export.header, export.names))
    ]
    assert_rows(quality.normalise_headers(spark, folder), expected)


def test_export_layouts(spark, folder, exports):
    received_at_by_layout = defaultdict(list)
    for row in plain.read_table_rows(folder, "order_files"):
        export = exports[row["file_id"]]
        received_at_by_layout[tuple(export.names), export.accepted].append(
            row["received_at"]
        )
    expected = [
        (",".join(names), is_valid, len(times), min(times), max(times))
        for (names, is_valid), times in received_at_by_layout.items()
    ]
    layouts_df = quality.export_layouts(spark, folder)
    assert_rows(layouts_df.withColumn("fault", layouts_df.fault.isNull()), expected)


def test_validate_csv_files(spark, folder, exports):
    expected = [
        (
            file_id,
            len(export.header),
            len(export.records),
            sum(len(record) < len(export.header) for record in export.records),
            sum(len(record) > len(export.header) for record in export.records),
            ",".join(export.missing),
            "customer_id" in export.names,
            export.accepted,
        )
        for file_id, export in exports.items()
    ]
    assert_rows(quality.validate_csv_files(spark, folder), expected)


def test_infer_column_types(spark, folder, exports):
    def infer_type(values: tuple) -> str:
        if all(
            text
            and re.fullmatch(" *[+-]?[0-9]+ *", text)
            and -(2**63) <= int(text) < 2**63
            for text in values
        ):
            return "integer"
        return (
            "float"
            if all(
                text is None or plain.NUMBER_PATTERN.fullmatch(text) for text in values
            )
            else "text"
        )

    def count_zero_padded(values: tuple) -> int:
        return sum(bool(re.fullmatch("0[0-9]+", text or "")) for text in values)

    expected = [
        (
            file_id,
            index + 1,
            infer_type(values),
            values.count(None),
            count_zero_padded(values),
        )
        for file_id, export in exports.items()
        for index, values in enumerate(zip(*export.values))
    ]
    assert_rows(quality.infer_column_types(spark, folder), expected)


def test_infer_file_date_format(spark, folder, exports):
    expected = []
    for file_id, export in exports.items():
        if export.names.count("order_date") == 1:
            date_index = export.names.index("order_date")
            if raw_dates := [
                values[date_index]
                for values in export.values
                if values[date_index] is not None
            ]:
                inferred_format = next(
                    (
                        fmt
                        for fmt in plain.DATE_FORMATS
                        if plain.parse_date(raw_dates[0], fmt)
                    ),
                    None,
                )
                parsed_dates = [
                    date
                    for text in raw_dates
                    if inferred_format
                    and (date := plain.parse_date(text, inferred_format))
                ]
                date_range = min(parsed_dates, default=None), max(
                    parsed_dates, default=None
                )
                expected.append(
                    (
                        file_id,
                        inferred_format,
                        len(raw_dates),
                        len(raw_dates) - len(parsed_dates),
                        *date_range,
                    )
                )
    assert_rows(quality.infer_file_date_format(spark, folder), expected)
