"""Tests for file handling, validation and warnings in full loads. All exports, valid or corrupt, are synthetic."""

import csv
import gzip
import io
import json
import random
from dataclasses import replace

import pytest

from tests import plain_python as plain
from tests.compare import assert_rows
from tests.samples import (
    HEADER,
    frame,
    make_order_line,
    make_raw_record,
    write_tables,
    make_zip,
)
from tillroll.config import LoadConfig
from tillroll.errors import BadInputError, MissingColumnsError
from tillroll.functions.dates import DAY_FIRST
from tillroll.operators import cleaning, quality
from tillroll.operators.exports import read_aligned_records, date_formats
from tillroll.plans.quality import infer_file_date_format, parse_order_dates
from tillroll.sources.archives import unpack_archives
from tillroll.sources.exports import exports_in_column, exports_in_files, land_exports
from tillroll.sources.store import Table

VALID_CSV = f"{HEADER}\n2023-01-02,10,20,5\n"


@pytest.fixture
def config(tmp_path) -> LoadConfig:
    return LoadConfig(str(tmp_path / "target"))


def create_archives_df(spark, *contents: bytes | None):
    rows = [
        {"archive_id": i, "file_name": f"week{i}.zip", "zip_bytes": data}
        for i, data in enumerate(contents)
    ]
    return frame(spark, "order_archives", rows)


def zip_csv(text: str) -> bytes:
    return make_zip(("orders.csv", text.encode()))


def create_order_files_df(spark, *texts: str):
    return frame(
        spark,
        "order_files",
        [{"file_id": i, "csv_text": text} for i, text in enumerate(texts)],
    )


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_unpack_extracts_last_member_of_valid_archives_byte_for_byte(spark, tmp_path):
    csv_bytes = "\N{BYTE ORDER MARK}a,b\r\n1,2".encode()
    duplicate_member_zip = make_zip(
        ("orders.csv", b"old"), ("../escape.csv", b""), ("orders.csv", csv_bytes)
    )
    bad_checksum_zip = make_zip(("orders.csv", csv_bytes), compression=0).replace(
        b"1,2", b"1,3"
    )
    for _ in range(2):
        unpack_archives(
            create_archives_df(spark, duplicate_member_zip, bad_checksum_zip),
            str(tmp_path / "landing"),
        )
        assert {
            file.name: file.read_bytes()
            for file in tmp_path.rglob("*")
            if file.is_file()
        } == {"0.csv": csv_bytes}


def generate_multiline_csv(seed: int) -> str:
    """Generate CSV text whose note fields contain quotes, commas, line breaks and text that resembles records."""
    rng = random.Random(seed)
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\r\n")
    writer.writerow(["\nNote\n", *HEADER.split(",")])
    for i in range(60):
        note = "".join(
            rng.choices(
                ['"', ",", "\n", "\r\n", "é", "x,2023-01-02,1,2,3\n"],
                k=rng.choice([0, 3, 40]),
            )
        )
        writer.writerow([note, f"{(i + 12) % 28 + 1}/1/2023", i, 0, 0])
        buffer.write(rng.choice(["", "", "\n", '5" nail,,1,2,3\n']))
    return buffer.getvalue()


@pytest.mark.parametrize("piece_bytes", [7, 150])
def test_file_splits_align_with_record_boundaries(spark, tmp_path, piece_bytes):
    texts = [generate_multiline_csv(seed) for seed in range(3)]
    landed_files = land_exports(create_order_files_df(spark, *texts), str(tmp_path))
    exports = exports_in_files(landed_files, key="file_id", piece_bytes=piece_bytes)
    expected = [
        (i, fields[0], fields[2])
        for i, text in enumerate(texts)
        for fields in plain.ParsedExport(text).records
    ]
    assert exports.pieces.count() > 50
    assert_rows(read_aligned_records(exports, ["note", "list_price"]), expected)


def test_splitting_long_text_preserves_records_and_order(spark):
    text = generate_multiline_csv(0)
    exports = exports_in_column(
        create_order_files_df(spark, text), long_text_bytes=100, records_per_piece=4
    )
    assert_rows(
        read_aligned_records(exports, ["note"]),
        [(0, fields[0]) for fields in plain.ParsedExport(text).records],
    )
    assert_rows(
        date_formats(exports).select("date_format", "unreadable_count"),
        [(DAY_FIRST, 0)],
    )


@pytest.mark.parametrize("headers", [["é", "b"], ["A B", "a_b"]])
def test_empty_or_duplicate_normalised_headers_raise(spark, headers):
    with pytest.raises(BadInputError, match=headers[0]):
        cleaning.with_clean_names(spark.createDataFrame([("1", "2")], headers))


def test_error_lists_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="cost_price, order_date"):
        cleaning.orders_from_text(
            frame(spark, "raw_orders", []).drop("order_date", "cost_price")
        )


def test_valid_records_log_no_warnings(spark, caplog):
    quality.check_quality(
        frame(
            spark,
            "raw_orders",
            [make_raw_record(), make_raw_record(order_date="N/A", cost_price="8")],
        )
    )
    assert not caplog.records


def test_nonstandard_dates_log_warnings_and_raise_with_fail_fast(
    spark, tmp_path, caplog
):
    dates = ["2023-01-02", "31/12/2022", "1/2/2023"]
    data_dir = write_tables(
        tmp_path,
        raw_orders=[
            make_raw_record(i, order_date=date) for i, date in enumerate(dates)
        ],
        order_files=[
            {"file_id": i, "csv_text": f"Order Date\n{date}"}
            for i, date in enumerate(dates)
        ],
    )
    with pytest.raises(BadInputError, match="31/12/2022"):
        parse_order_dates(spark, data_dir, fail_fast=True)
    infer_file_date_format(spark, data_dir, str(tmp_path))

    for warning in (
        "1 order dates are not in the expected form",
        "1 order dates are unreadable",
        "2 exports have",
    ):
        assert warning in caplog.text
    assert_rows(
        Table(spark, f"{tmp_path}/date_warnings").read().select("file_id"), [(1,), (2,)]
    )
