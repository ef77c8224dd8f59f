"""Byte-level file I/O inside Spark tasks, which the built-in data sources do not support."""

import io
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial, reduce
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count_if, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.operators.frames import shuffle_task_count
from tillroll.sources.files import HadoopFiles
from tillroll.workspace import checkpoint_with_metrics, ship_module_with_tasks

ship_module_with_tasks(__name__)

_BATCH_ROWS = 10_000
_BATCH_TEXT_SIZE = 4 * 2**20


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def open_file(uri: str) -> BinaryIO:
    """Open a file for random-access reads."""
    fs, path = _resolve_filesystem(uri)
    return io.BufferedReader(fs.open_input_file(path), buffer_size=2**16)


@contextmanager
def create_file(uri: str) -> Iterator[BinaryIO]:
    """Write a file atomically, so that failed or retried tasks never expose partial output."""
    fs, path = _resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    stream = fs.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, path)


def landing_file_name(key: object) -> str:
    """Return a delivery's file name in a landing folder, URL-encoding the key to prevent path traversal."""
    return f"{quote(str(key), safe='')}.csv"


def _list_folders(
    root: str, suffix: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List each folder's files ending in ``suffix`` and its subfolders (null ``size``), skipping hidden entries."""
    schema = pa.schema({"name": pa.string(), "size": pa.int64()})
    for folder in (name for batch in batches for name in batch["name"].to_pylist()):
        fs, path = _resolve_filesystem(f"{root}/{folder}")
        entries = [
            {
                "name": posixpath.join(folder, entry.base_name),
                "size": entry.size if entry.is_file else None,
            }
            for entry in fs.get_file_info(pyarrow.fs.FileSelector(path))
            if not entry.base_name.startswith((".", "_"))
            and (
                entry.base_name.lower().endswith(suffix)
                if entry.is_file
                else _is_folder(entry)
            )
        ]
        yield from pa.Table.from_pylist(entries, schema).to_batches(_BATCH_ROWS)


def _is_folder(entry: pyarrow.fs.FileInfo) -> bool:
    return entry.type == pyarrow.fs.FileType.Directory


def _files_by_depth(
    folders_df: DataFrame, root: str, suffix: str
) -> Iterator[DataFrame]:
    """Traverse the folders breadth-first, yielding one DataFrame of files for each level that has any."""
    listing_df = folders_df.mapInArrow(
        partial(_list_folders, root, suffix), "name string, size bigint"
    )
    is_file = col("size").isNotNull()
    level_df, metrics = checkpoint_with_metrics(
        listing_df, files=count_if(is_file), folders=count_if(~is_file)
    )
    if metrics["files"]:
        yield level_df.where(is_file)
    if metrics["folders"]:
        subfolders_df = level_df.where(~is_file).repartition(
            shuffle_task_count(folders_df.sparkSession), "name"
        )
        yield from _files_by_depth(subfolders_df, root, suffix)


def list_files(spark: SparkSession, source: str, suffix: str) -> DataFrame:
    """Return ``name``, ``path`` and ``size`` for one file or for all files under a folder, including empty files.

    The listing is distributed across tasks, so no single machine holds the whole tree. As in Spark, names that
    start with a dot or an underscore are skipped because they mark incomplete copies.
    """
    root = HadoopFiles(spark, source).root
    fs, path = _resolve_filesystem(root)
    root_info = fs.get_file_info(path)
    if root_info.is_file:
        return spark.createDataFrame(
            pa.table(
                {
                    "name": [root_info.base_name],
                    "path": [root],
                    "size": [root_info.size],
                }
            )
        )
    root_df = spark.createDataFrame(pa.table({"name": [""]}))
    levels = (
        list(_files_by_depth(root_df, root, suffix)) if _is_folder(root_info) else []
    )
    if not levels:
        raise FileNotFoundError(f"there is no {suffix} file in {root}")
    return reduce(DataFrame.union, levels).select(
        "name", concat(lit(f"{root}/"), "name").alias("path"), "size"
    )


def for_each_file(
    df: DataFrame,
    func: Callable[[dict], dict],
    added_ddl: str,
    drops: Iterable[str] = (),
) -> DataFrame:
    """Add the columns in ``added_ddl`` by applying ``func`` to each row, which represents a file or a file split."""
    schema = StructType(
        [*df.drop(*drops).schema, *StructType.fromDDL(added_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    column_names = schema.names

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, buffered_size = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            output_row = row | func(row)
            results.append({name: output_row.get(name) for name in column_names})
            buffered_size += sum(
                len(value)
                for value in results[-1].values()
                if isinstance(value, str | bytes)
            )
            if buffered_size >= _BATCH_TEXT_SIZE or len(results) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(results, arrow_schema)
                results, buffered_size = [], 0
        if results:
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return df.mapInArrow(process_partition, schema)
