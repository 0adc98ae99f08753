"""List the files in drop folders and assign them to feeds.

The listing contains only metadata, so tasks open a file only after it has passed all filters and
joins. Spark's `binaryFile` source would read every file before a join with a ledger could filter
it out, and would skip workbooks whose names start with an underscore.
"""

import posixpath
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from fnmatch import translate
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    lit,
    substring_index,
    when,
)

from stemhouse.session import register_module_by_value
from stemhouse.storage.locations import Location

register_module_by_value(__name__)

LOCK_FILE_PREFIX = "~$"
LISTING_SCHEMA = "file_path string, size_bytes bigint, modified_ts timestamp_ntz"
FILE_COLUMNS = ("feed", "file_path", "size_bytes", "modified_ts", "delivery_id")
NAMES_PER_BATCH = 50_000


class FilesChangedError(OSError):
    """Raised when a file is deleted or modified between listing and reading."""

    def __init__(self, file_path: str):
        super().__init__(f"{file_path} changed while it was being read")


@dataclass(frozen=True)
class FileSet:
    """The files directly in `folder` whose names contain `fragment` and end with `extension`.

    If `name` is set, only that file matches. Matching is case-sensitive and, except for `glob`,
    literal. Lock files that spreadsheet programs create for open workbooks are excluded.
    """

    folder: str
    fragment: str = ""
    extension: str = ".xlsx"
    name: str | None = None
    glob: str = "*"

    @property
    def place(self) -> str:
        """The file path if `name` is set, otherwise the folder path, relative to the drop root."""
        return posixpath.join(self.folder, self.name) if self.name else self.folder

    def holds(self, file_path: Column) -> Column:
        """Return a predicate for whether a path, relative to the drop root, matches this set."""
        if self.name:
            return file_path == self.place
        prefix = posixpath.join(self.folder, "")
        file_name = substring_index(file_path, "/", -1)
        return (
            file_path.startswith(prefix)
            & (file_path == concat(lit(prefix), file_name))
            & file_name.contains(self.fragment)
            & file_name.endswith(self.extension)
            & file_name.rlike(rf"\A{translate(self.glob)}")
            & ~file_name.startswith(LOCK_FILE_PREFIX)
        )


def assign_feeds(files_df: DataFrame, feeds: Mapping[str, FileSet]) -> DataFrame:
    """Add a `feed` column, returning one row per file and matching feed."""
    matches = (
        when(file_set.holds(col("file_path")), feed) for feed, file_set in feeds.items()
    )
    return files_df.withColumn("feed", explode(array_compact(array(*matches))))


def open_root(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to an Arrow file system and path, for use inside a task."""
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


@contextmanager
def open_listed(
    filesystem: fs.FileSystem, root: str, file: Mapping
) -> Iterator[pa.NativeFile]:
    """Open a listed file inside a task.

    Raise `FilesChangedError` if its size differs from the listing or it changes during the read.
    """
    path = f"{root}/{file['file_path']}"
    info_before = filesystem.get_file_info(path)
    if info_before.size != file["size_bytes"]:
        raise FilesChangedError(file["file_path"])
    with filesystem.open_input_file(path) as stream:
        yield stream
    info_after = filesystem.get_file_info(path)
    if (info_after.size, info_after.mtime_ns) != (
        info_before.size,
        info_before.mtime_ns,
    ):
        raise FilesChangedError(file["file_path"])


class DropFolder:
    """A folder tree accessible to all executors.

    `deliveries` is an optional log with one row per `file_path`. Its `delivery_id` breaks ties
    between files with the same timestamp. Its `modified_ts`, if present, is used for file systems
    that do not preserve modification times.
    """

    def __init__(
        self, spark: SparkSession, root: str, deliveries: DataFrame | None = None
    ):
        self.spark = spark
        self.location = Location(spark, root)
        self.deliveries = deliveries

    def files(self, feeds: Mapping[str, FileSet]) -> DataFrame:
        """Return one row per feed and file, regardless of content. Missing folders are skipped."""
        folders = {file_set.folder for file_set in feeds.values() if not file_set.name}
        paths = {
            file_set.place
            for file_set in feeds.values()
            if file_set.folder not in folders
        }
        df = assign_feeds(self._list(sorted(folders), sorted(paths)), feeds)
        if self.deliveries is None:
            return df.withColumn("delivery_id", lit(0).cast("bigint")).select(
                *FILE_COLUMNS
            )
        deliveries_df = self.deliveries.withColumnRenamed("modified_ts", "logged_ts")
        df = df.join(deliveries_df, "file_path", "left")
        if "logged_ts" in deliveries_df.columns:
            df = df.withColumn("modified_ts", coalesce("logged_ts", "modified_ts"))
        return df.select(*FILE_COLUMNS)

    def _list(self, folders: list[str], file_paths: list[str]) -> DataFrame:
        """List file metadata in parallel, with one task per folder or explicit file path."""
        uri = self.location.escaped_uri()
        paths = folders + file_paths

        def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index in batch["id"].to_pylist():
                    yield from _list_file_batches(
                        uri, paths[index], is_folder=index < len(folders)
                    )

        return self.spark.range(0, len(paths), 1, len(paths)).mapInArrow(
            list_files, LISTING_SCHEMA
        )


def _list_file_batches(
    uri: str, rel_path: str, is_folder: bool
) -> Iterator[pa.RecordBatch]:
    filesystem, root = open_root(uri)
    path = f"{root}/{rel_path}"
    folder = rel_path if is_folder else posixpath.dirname(rel_path)
    selector = fs.FileSelector(path, allow_not_found=True) if is_folder else [path]
    entries = filesystem.get_file_info(selector)
    for files in batched(
        (entry for entry in entries if entry.is_file), NAMES_PER_BATCH
    ):
        yield pa.record_batch(
            {
                "file_path": [posixpath.join(folder, file.base_name) for file in files],
                "size_bytes": [file.size for file in files],
                "modified_ts": pa.array(
                    [file.mtime_ns // 1000 for file in files], "timestamp[us]"
                ),
            }
        )
