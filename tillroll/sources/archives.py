"""Validate ZIP archives and extract their CSV exports into a landing folder."""

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.errors import BadInputError
from tillroll.operators.frames import ensure_parallelism, shuffle_task_count
from tillroll.sources.files import HadoopFiles
from tillroll.sources.task_files import (
    create_file,
    for_each_file,
    landing_file_name,
    list_files,
    open_file,
)
from tillroll.workspace import checkpoint, ship_module_with_tasks

ship_module_with_tasks(__name__)

UNREADABLE_STATUSES = ("missing", "corrupt")
NO_CSV = "no_csv"

_CHUNK_BYTES = 2**20
# Exceptions that zipfile and its decompressors raise on malformed input.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
)


@contextmanager
def _translate_corruption_errors(in_memory: bool) -> Iterator[None]:
    """Re-raise corruption errors as ``BadZipFile``. File system errors are not corruption and must fail the task."""
    try:
        yield
    except (*_CORRUPTION_ERRORS, OSError) if in_memory else _CORRUPTION_ERRORS as error:
        raise zipfile.BadZipFile(str(error)) from error


def _iter_member_chunks(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo, in_memory: bool
) -> Iterator[bytes]:
    with _translate_corruption_errors(in_memory), archive.open(member) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            yield chunk


def _read_export_chunks(
    archive: zipfile.ZipFile, name: str, in_memory: bool
) -> tuple[int, Iterator[bytes]] | None:
    """Return the size and chunks of the last member called ``name``, if any, after verifying all other checksums."""
    target = next(
        (
            member
            for member in reversed(archive.infolist())
            if member.orig_filename == name
        ),
        None,
    )
    for member in archive.infolist():
        if member is not target:
            for _ in _iter_member_chunks(archive, member, in_memory):
                pass
    return (
        None
        if target is None
        else (target.file_size, _iter_member_chunks(archive, target, in_memory))
    )


def _write_landing_file(chunks: Iterator[bytes], path: str) -> dict:
    digest, size = hashlib.sha256(), 0
    with create_file(path) as file:
        for chunk in chunks:
            digest.update(chunk)
            size += file.write(chunk)
    return {
        "status": "ok",
        "csv_path": path,
        "csv_size": size,
        "csv_sha256": digest.hexdigest(),
    }


def _decode_or_land(chunks: Iterator[bytes], path: str) -> dict:
    content = b"".join(chunks)
    try:
        return {"status": "ok", "csv_text": content.decode()}
    except UnicodeDecodeError:
        return _write_landing_file(iter([content]), path)


def _unpack(
    row: dict, key: str, member: str, landing: str, land_from_bytes: int
) -> dict:
    in_memory = "zip_bytes" in row
    if in_memory and row["zip_bytes"] is None:
        return {"status": "missing"}
    with (
        io.BytesIO(row["zip_bytes"]) if in_memory else open_file(row["zip_path"])
    ) as source:
        try:
            with _translate_corruption_errors(in_memory):
                archive = zipfile.ZipFile(source)
            if (export := _read_export_chunks(archive, member, in_memory)) is None:
                return {"status": NO_CSV}
            size, chunks = export
            return (
                _write_landing_file if size >= land_from_bytes else _decode_or_land
            )(chunks, f"{landing}/{landing_file_name(row[key])}")
        except zipfile.BadZipFile:
            return {"status": "corrupt"}


def list_archives(spark: SparkSession, source: str) -> DataFrame:
    """List the ZIP archives at ``source``, a file or folder, as ``source_file`` and ``zip_path`` columns."""
    files_df = list_files(spark, source, ".zip").repartition(
        shuffle_task_count(spark), "name"
    )
    return files_df.select(
        col("name").alias("source_file"), col("path").alias("zip_path")
    )


def unpack_archives(
    archives_df: DataFrame,
    landing: str,
    *,
    key: str = "archive_id",
    member: str = "orders.csv",
    stop_at: Sequence[str] = (),
    land_from_bytes: int = 0,
) -> DataFrame:
    """Extract ``member`` from each valid archive to ``<key>.csv``, byte for byte, and report each archive's status.

    Archives are read from the ``zip_bytes`` column or the files at ``zip_path``. Members are streamed, so they may
    be of any size. The result adds ``status`` (``ok``, ``missing``, ``corrupt`` or ``no_csv``) and, for ``ok``,
    ``csv_path``, ``csv_size`` and ``csv_sha256``. UTF-8 text smaller than ``land_from_bytes`` is returned inline as
    ``csv_text`` instead of written to a file. Raises ``BadInputError`` if any archive's status is in ``stop_at``.
    """
    root = HadoopFiles(archives_df.sparkSession, landing).make_root()
    unpack = partial(
        _unpack, key=key, member=member, landing=root, land_from_bytes=land_from_bytes
    )
    added_schema = "status string, csv_path string, csv_size bigint, csv_sha256 string, csv_text string"
    unpacked_df = checkpoint(
        for_each_file(
            ensure_parallelism(archives_df, key),
            unpack,
            added_schema,
            drops=["zip_bytes"],
        )
    )
    if stop_at and (
        failed_row := unpacked_df.filter(col("status").isin(*stop_at))
        .orderBy(key)
        .first()
    ):
        name_suffix = f" ({failed_row.file_name})" if "file_name" in failed_row else ""
        raise BadInputError(
            f"archive {failed_row[key]}{name_suffix} cannot be unpacked: {failed_row.status}"
        )
    return unpacked_df
