"""Versioned output tables with atomic commits.

Overwriting a folder in place loses the table if the job fails midway, and is impossible for a job that also
reads the table. Each write therefore goes to a new sub-folder and is committed by a small version file, a
manifest of the sub-folders that make up the table::

    df_orders/_writes/write-id=v1-5f3a/year_month=202403/part-00000.parquet
    df_orders/_versions/0000000001.json

An append lists only its own sub-folders, so its cost does not grow with the number of earlier writes.

Readers always see a consistent snapshot, never a partial write. Reading the table's folder as plain files would mix
current and superseded rows, so it fails instead: the data is hidden from such readers, and a visible text file
explains why. Nothing is deleted unless :meth:`Table.keep_versions` is called. Concurrent writers are not supported.
"""

import json
import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.sources.files import HadoopFiles

log = logging.getLogger(__name__)

# Spark reads a write's folder as an extra partition column. The hyphen avoids collisions with cleaned column names.
_WRITE_ID_PREFIX = "write-id="
_WRITES_FOLDER = "_writes"
_NOTICE_FILE = "READ-ME-FIRST.txt"
_NOTICE_TEXT = (
    "The files in _versions say which folders hold this table's rows. Other folders hold replaced rows.\n"
    "Read it with tillroll.sources.store.Table, whose folders() lists the current ones for other tools.\n"
)
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Batch(NamedTuple):
    """An idempotency key made of a writer ID and batch number. A table skips batches it has already committed."""

    writer: str
    number: int


@dataclass(frozen=True)
class _Version:
    """A version manifest: the table layout, the ``kept`` and newly ``added`` folders, and each writer's last batch.

    An append leaves ``kept`` empty. It inherits the folders of the version it ``extends`` and all those added since.
    """

    file_format: str
    partition_by: list[str]
    number: int = 0
    schema: dict | None = None
    kept: list[str] = field(default_factory=list)
    added: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    extends: int | None = None

    def has(self, batch: Batch | None) -> bool:
        return (
            batch is not None
            and batch.writer in self.batches
            and self.batches[batch.writer] >= batch.number
        )

    def arranged(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema and rebalance by any partition columns to avoid small files and skew."""
        if self.schema is not None:
            schema = StructType.fromJson(self.schema)
            if set(df.columns) != set(schema.names):
                raise ValueError(
                    f"the rows have the columns {df.columns}, but the table has {schema.names}"
                )
            df = df.to(schema)
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df


def _write_root_folder(folder: str) -> str:
    """Return the root folder of the write that contains this partition folder."""
    return "/".join(folder.split("/")[:2])


def _version_file(number: int) -> str:
    return f"_versions/{number:010d}.json"


class Table:
    """A versioned table at ``path``, optionally partitioned by numeric or digit-string columns.

    ``file_format`` and ``partition_by`` apply when it is created or replaced. Other writes keep the existing layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        write_options: Mapping[str, object] | None = None,
    ):
        self._spark = spark
        self._blank = _Version(file_format, list(partition_by))
        self._write_options = write_options or {}
        self._files = HadoopFiles(spark, path)
        self._latest_seen = 0
        self._versions_kept: int | None = None
        self._own_folders: set[str] = set()
        self._added_by = cache(lambda number: self._describe(number).added)
        self.path = self._files.root

    def version(self) -> int:
        """Return the current version (the number of committed writes), or 0 if the table does not exist."""
        if not self._latest_seen:
            version_files = [
                name
                for name in self._files.names("_versions")
                if name.endswith(".json")
            ]
            self._latest_seen = (
                int(version_files[-1].removesuffix(".json")) if version_files else 0
            )
        # Streams call this every micro-batch, so list the growing version log only once and then probe for new files.
        while self._files.exists(_version_file(self._latest_seen + 1)):
            self._latest_seen += 1
        return self._latest_seen

    def exists(self) -> bool:
        return self.version() > 0

    def has(self, batch: Batch | None) -> bool:
        """Return whether this batch, or a later one from the same writer, has been committed."""
        return self._describe().has(batch)

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of the table at ``version`` (default: latest). Later writes do not change the result."""
        manifest = self._describe(version)
        return self._load(manifest, self._folders(manifest))

    def read_last_write(self) -> DataFrame:
        """Read only the rows added by the latest write."""
        manifest = self._describe()
        return self._load(manifest, manifest.added)

    def read_partitions(
        self, values: Iterable, version: int | None = None
    ) -> DataFrame:
        """Read rows whose first partition column is in ``values``. Other partitions are pruned before file listing."""
        manifest = self._describe(version)
        return self._load(manifest, self._folders_of(manifest, values))

    def replace(self, df: DataFrame, batch: Batch | None = None) -> int:
        """Replace the table's rows and schema, and return the number of rows written."""
        current = self._describe()
        empty_manifest = replace(
            self._blank, number=current.number, batches=current.batches
        )
        return self._write(empty_manifest.arranged(df), empty_manifest, [], batch)

    def append(self, df: DataFrame, batch: Batch | None = None) -> int:
        """Append rows without rewriting existing files, and return the number of rows written."""
        current = self._describe()
        return self._write(current.arranged(df), current, None, batch)

    def replace_partitions(
        self,
        values: Iterable,
        df: DataFrame,
        batch: Batch | None = None,
        *,
        staying: DataFrame | None = None,
    ) -> int:
        """Overwrite the partitions in ``values`` with ``df``, including those for which ``df`` has no rows.

        ``staying`` holds rows to retain from those partitions. They are already clustered and are not reshuffled.
        """
        current = self._describe()
        replaced_folders = set(self._folders_of(current, values))
        retained_folders = [
            folder
            for folder in self._folders(current)
            if folder not in replaced_folders
        ]
        df = current.arranged(df)
        return self._write(
            df if staying is None else staying.unionByName(df),
            current,
            retained_folders,
            batch,
        )

    def compact(self) -> int:
        """Compact the small files from many batches into fewer files. No rows are recorded as added by this write."""
        current = self._describe()
        return self._write(current.arranged(self.read()), current, [], None, adds=False)

    def folders(self) -> list[str]:
        """Return the current version's data folders, for tools that read the files directly."""
        return [f"{self.path}/{folder}" for folder in self._folders(self._describe())]

    def superseded_folders(self) -> list[str]:
        """Return the folders used only by earlier versions or uncommitted writes."""
        write_roots = [
            f"{_WRITES_FOLDER}/{name}" for name in self._files.names(_WRITES_FOLDER)
        ]
        all_folders = {
            f"{self.path}/{leaf}"
            for write_root in write_roots
            for leaf in self._leaves(write_root)
        }
        return sorted(all_folders - set(self.folders()))

    def keep_versions(self, count: int) -> None:
        """After each write, delete folders this instance wrote that none of the last ``count`` versions references.

        Folders written by other runs are never deleted; :meth:`superseded_folders` lists the obsolete ones.
        """
        if count < 1:
            raise ValueError("at least the current version must be kept")
        self._versions_kept = count

    def _expire(self, latest_version: int) -> None:
        retained_versions = range(
            max(latest_version - self._versions_kept, 0) + 1, latest_version + 1
        )
        live_folders = {
            folder
            for number in retained_versions
            for folder in self._folders(self._describe(number))
        }
        live_write_roots = set(map(_write_root_folder, live_folders))
        for folder in self._own_folders - live_folders:
            self._files.remove(
                folder
                if _write_root_folder(folder) in live_write_roots
                else _write_root_folder(folder)
            )
        self._own_folders &= live_folders

    def _describe(self, version: int | None = None) -> _Version:
        number = self.version() if version is None else version
        return (
            _Version(**json.loads(self._files.read_text(_version_file(number))))
            if number
            else self._blank
        )

    def _folders(self, version: _Version) -> list[str]:
        if version.extends is None:
            return version.kept + version.added
        appends = map(self._added_by, range(version.extends + 1, version.number + 1))
        return self._folders(self._describe(version.extends)) + [
            folder for added in appends for folder in added
        ]

    def _folders_of(self, version: _Version, values: Iterable) -> list[str]:
        """Return the folders for these values of the first partition column."""
        partition_names = {
            f"{version.partition_by[0]}={_NULL_PARTITION if value is None else value}"
            for value in values
        }
        return [
            folder
            for folder in self._folders(version)
            if partition_names.intersection(folder.split("/"))
        ]

    def _leaves(self, folder: str, depth: int | None = None) -> list[str]:
        """List the partition folders ``depth`` levels below ``folder``, or the leaf folders if ``depth`` is None."""
        if depth == 0:
            return [folder]
        children = [
            f"{folder}/{name}" for name in self._files.names(folder) if "=" in name
        ]
        if depth is None and not children:
            return [folder]
        return [
            leaf
            for child in children
            for leaf in self._leaves(child, depth and depth - 1)
        ]

    def _load(self, version: _Version, folders: Sequence[str]) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        schema = StructType.fromJson(version.schema)
        if not folders:
            return self._spark.createDataFrame([], schema).limit(0)
        reader = self._spark.read.format(version.file_format).schema(schema)
        reader = reader.option("basePath", f"{self.path}/{_WRITES_FOLDER}")
        return reader.load([f"{self.path}/{folder}" for folder in folders]).to(schema)

    def _write(
        self,
        df: DataFrame,
        current: _Version,
        retained_folders: list[str] | None,
        batch: Batch | None,
        *,
        adds: bool = True,
    ) -> int:
        """Write ``df`` to a new folder, then commit it together with ``retained_folders`` (``None`` retains all)."""
        if current.has(batch):
            log.info("%s already holds batch %d", self.path, batch.number)
            return 0
        version_number = current.number + 1
        folder = f"{_WRITES_FOLDER}/{_WRITE_ID_PREFIX}v{version_number}-{uuid.uuid4().hex[:12]}"
        observation = Observation()
        writer = df.observe(observation, F.count("*").alias("rows")).write.format(
            current.file_format
        )
        writer.options(**self._write_options).partitionBy(*current.partition_by).save(
            f"{self.path}/{folder}"
        )
        row_count = observation.get["rows"]

        base_version = None
        if retained_folders is None:
            retained_folders = []
            base_version = current.extends or current.number or None
        new_folders = (
            self._leaves(folder, len(current.partition_by))
            if row_count or not (retained_folders or base_version)
            else []
        )
        version = replace(
            current,
            number=version_number,
            schema=df.schema.toNullable().jsonValue(),
            kept=retained_folders if adds else retained_folders + new_folders,
            added=new_folders if adds else [],
            batches=(
                {**current.batches, batch.writer: batch.number}
                if batch
                else current.batches
            ),
            extends=base_version,
        )
        if not self._files.exists(_NOTICE_FILE):
            self._files.create_text(_NOTICE_FILE, _NOTICE_TEXT)
        self._files.create_text(
            _version_file(version_number), json.dumps(asdict(version))
        )
        if self._versions_kept:
            self._own_folders.update(new_folders or [folder])
            self._expire(version_number)
        log.info("wrote %d rows to %s", row_count, self.path)
        return row_count
