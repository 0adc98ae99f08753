"""Restore drop folders from the archive of all delivered files."""

import os
import posixpath
from collections.abc import Iterator, Sequence
from datetime import datetime
from errno import EEXIST, EISDIR, ENAMETOOLONG, ENOTDIR
from functools import partial, reduce
from logging import getLogger
from operator import or_

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from stemhouse.functions.dates import timestamp_ntz_literal
from stemhouse.session import register_module_by_value
from stemhouse.sources.folders import DropFolder, FileSet, open_root
from stemhouse.storage.scratch import Scratch

log = getLogger(__name__)
register_module_by_value(__name__)

# An empty, `.` or `..` path segment would let a delivery's path escape or alias the root.
UNSAFE_PATH_PATTERN = r"(\A|/)\.{0,2}(/|\z)|\x00"
# Errors caused by the path itself. Any other error, such as a full disk, fails the job.
PATH_ERRORS = (EEXIST, EISDIR, ENAMETOOLONG, ENOTDIR)
UNRESTORED_SCHEMA = "file_path string, problem string"


def get_latest_deliveries(df: DataFrame) -> DataFrame:
    """Return each path's latest delivery timestamp and id, without shuffling file contents."""
    latest = F.max(struct("modified_ts", "delivery_id")).alias("newest")
    return df.groupBy("file_path").agg(latest).select("file_path", "newest.*")


def restore_folder(df: DataFrame, *file_sets: FileSet) -> DropFolder:
    """Restore the latest delivery of each path in `file_sets` to the file system.

    Deliveries with invalid paths are recorded with their `problem` in the `_unrestored` folder.
    """
    return next(restore_folder_snapshots(df, [None], *file_sets))


def restore_folder_snapshots(
    df: DataFrame, cutoffs: Sequence[datetime | None], *file_sets: FileSet
) -> Iterator[DropFolder]:
    """Yield a snapshot of the drop folder as of each cutoff (exclusive).

    Cutoffs must be in ascending order. All snapshots share one folder tree, updated in place.
    """
    spark = df.sparkSession
    root = Scratch.for_session(spark)
    uri = root.escaped_uri()
    preserves_mtime = uri.startswith("file:")

    df = df.filter(
        reduce(or_, (file_set.holds(col("file_path")) for file_set in file_sets))
    )
    pending = df.withColumn("is_unsafe", col("file_path").rlike(UNSAFE_PATH_PATTERN))
    for step, cutoff in enumerate(cutoffs):
        delivered = (
            col("modified_ts") < timestamp_ntz_literal(cutoff) if cutoff else lit(True)
        )
        latest = get_latest_deliveries(df.filter(delivered))
        changed = pending.filter(delivered).join(latest, "delivery_id", "left_semi")
        report_path = f"_unrestored/step={step}"
        failed = root.hold(
            changed.mapInArrow(partial(_write_files, uri), UNRESTORED_SCHEMA),
            report_path,
        )
        if failed.count:
            log.warning(
                "%d files cannot be restored; see %s/%s",
                failed.count,
                root.uri,
                report_path,
            )
        pending = pending.filter(~delivered)
        yield DropFolder(
            spark, root.uri, latest.drop("modified_ts") if preserves_mtime else latest
        )


def _write_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = open_root(uri)
    for batch in batches:
        paths = batch["file_path"].to_pylist()
        unsafe = batch["is_unsafe"].to_pylist()
        mtimes = batch["modified_ts"].cast("int64").to_pylist()
        for path, is_unsafe, content, mtime_us in zip(
            paths, unsafe, batch["file_bytes"], mtimes
        ):
            if is_unsafe:
                error_message = "the path could lead outside its folder"
            else:
                error_message = _write_file(
                    filesystem, root, path, content.as_buffer(), mtime_us
                )
            if error_message:
                yield pa.record_batch({"file_path": [path], "problem": [error_message]})


def _write_file(
    filesystem: fs.FileSystem, root: str, path: str, content: pa.Buffer, mtime_us: int
) -> str | None:
    """Write to a temporary file and rename it, so a retry leaves no partially written target.

    Return an error message if the path is invalid, or None on success.
    """
    temp_path = f"{root}/.draft-{os.urandom(16).hex()}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    if isinstance(filesystem, fs.LocalFileSystem):
        os.utime(temp_path, ns=(mtime_us * 1000, mtime_us * 1000))
    try:
        filesystem.create_dir(posixpath.dirname(f"{root}/{path}"))
        filesystem.move(temp_path, f"{root}/{path}")
    except OSError as error:
        if error.errno not in PATH_ERRORS:
            raise
        return os.strerror(error.errno)
    return None
