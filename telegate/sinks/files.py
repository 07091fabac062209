"""File tables written micro-batch by micro-batch, that grow old without growing slow.

Each micro-batch owns a folder, ``batch_id=N``. It is written under a hidden name and then
renamed, so it appears whole or not at all; a micro-batch that is replayed after a failure
carries the same rows and finds its folder there. ``compact`` merges the folders of finished
micro-batches into one, ``merged=A-B``. Its name says which folders it replaces, so readers
change from the old files to the new ones in the moment it appears, and a crash at any point
leaves either the old files or the merged ones in use.

``replace_rows`` exchanges all rows of a table in the same way, and ``add_rows`` adds rows that
come from no micro-batch, in a folder ``added=NAME``.

The file system must rename folders atomically, as HDFS, ABFS and local disks do. Read these
tables with ``read_batches``; a plain scan sees a merged folder next to those it replaces.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"
MERGED, ADDED = "merged", "added"
FILE_BYTES = 128 << 20

# Folders that this process made, the only ones it may remove.
_made: set[str] = set()


def _path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def folder_names(spark: SparkSession, location: str) -> list[str]:
    """The names in a folder on any Hadoop file system; none if it is missing."""
    files, path = _path(spark, location)
    return [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []


def publish(df: DataFrame, location: str, partition_by: str | None = None, partitions: Iterable[str] = ()) -> bool:
    """Write ``df`` as a new folder that appears whole; False if the folder is there already.

    Values in ``partitions`` get a folder even if they have no rows.
    """
    spark = df.sparkSession
    files, target = _path(spark, location)
    if files.exists(target):
        return False
    parent, name = location.rstrip("/").rsplit("/", 1)
    hidden = f"{parent}/_writing-{uuid.uuid4().hex}"
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(hidden)
    for value in partitions:
        files.mkdirs(_path(spark, f"{hidden}/{partition_by}={value}")[1])
    source = _path(spark, hidden)[1]
    if files.exists(target) or not files.rename(source, target):
        files.delete(source, True)
        raise RuntimeError(f"{location} was written by someone else at the same time")
    _made.add(f"{parent}/{name}")
    return True


def remove_made(spark: SparkSession, location: str) -> None:
    """Remove a replaced folder if this process made it or the folder around it; else leave it."""
    if location in _made or location.rsplit("/", 1)[0] in _made:
        files, path = _path(spark, location)
        files.delete(path, True)
        _made.discard(location)


@dataclass(frozen=True, order=True)
class Part:
    """A folder of a table and the micro-batches it holds; later editions replace earlier ones."""

    first: int
    last: int
    edition: int
    name: str


def list_parts(spark: SparkSession, table_location: str) -> tuple[list[Part], list[Part]]:
    """The folders of a table that are in use, in order, and those that a merged one replaces."""
    found = []
    for name in folder_names(spark, table_location):
        kind, _, ids = name.partition("=")
        if kind == BATCH_COLUMN:
            found.append(Part(int(ids), int(ids), -1, name))
        elif kind == MERGED:
            found.append(Part(*map(int, ids.split("-")), name))
    used: list[Part] = []
    replaced = []
    for part in sorted(found, key=lambda p: (p.first, -p.last, -p.edition)):
        (replaced if used and part.last <= used[-1].last else used).append(part)
    return used, replaced


def write_batch(df: DataFrame, table_location: str, batch_id: int) -> bool:
    """Add micro-batch ``batch_id`` to a table, unless it is there already."""
    used, _ = list_parts(df.sparkSession, table_location)
    if any(part.first <= batch_id <= part.last for part in used):
        return False
    return publish(df, f"{table_location.rstrip('/')}/{BATCH_COLUMN}={int(batch_id)}")


def replace_table(df: DataFrame, table_location: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as the whole content of the table at ``table_location``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(table_location)


def read_parts(spark: SparkSession, table_location: str, schema: T.StructType, parts: list[Part], with_added: bool = False) -> DataFrame:
    """The rows of some folders of a table, with their micro-batch where it is known."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    root = table_location.rstrip("/")
    single = [f"{root}/{p.name}" for p in parts if p.name.startswith(BATCH_COLUMN)]
    merged = [f"{root}/{p.name}" for p in parts if p.name.startswith(MERGED)]
    added = [f"{root}/{name}" for name in folder_names(spark, root) if name.startswith(f"{ADDED}=")] if with_added else []
    frames = []
    if single:
        frames.append(spark.read.schema(full).option("basePath", root).parquet(*single))
    if merged or added:
        frames.append(spark.read.schema(full).parquet(*merged, *added))
    return reduce(DataFrame.unionByName, frames) if frames else spark.createDataFrame([], full)


def read_batches(
    spark: SparkSession, table_location: str, schema: T.StructType, keep_batch_id: bool = False, before: int | None = None
) -> DataFrame:
    """Read a table written batch by batch, with the declared row schema.

    A table that a batch job wrote whole is read as it is. With ``before``, only micro-batches
    with smaller ids are read.
    """
    used, _ = list_parts(spark, table_location)
    if before is not None:
        used = [part for part in used if part.last < before]
    elif not used and not any(name.startswith(f"{ADDED}=") for name in folder_names(spark, table_location)):
        try:
            df = spark.read.schema(schema).parquet(table_location).withColumn(BATCH_COLUMN, F.lit(None).cast("long"))
            return df if keep_batch_id else df.drop(BATCH_COLUMN)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
    df = read_parts(spark, table_location, schema, used, with_added=before is None)
    return df if keep_batch_id else df.drop(BATCH_COLUMN)


def compact(
    spark: SparkSession,
    table_location: str,
    schema: T.StructType,
    before: int | None = None,
    merge: Callable[[DataFrame], DataFrame] | None = None,
    file_bytes: int = FILE_BYTES,
) -> bool:
    """Merge the small folders of a table into one; False if there is nothing to merge.

    The newest folders are merged back to the first that fills a file of ``file_bytes``, so the
    number of files follows the amount of data. ``before`` leaves micro-batches from that id on
    alone, and ``merge`` can condense the rows. Writers and readers go on meanwhile; only one
    compaction of a table may run at a time. Folders that an earlier call replaced are removed
    if this process made them, so a reader has until the next call to finish.
    """
    used, replaced = list_parts(spark, table_location)
    root = table_location.rstrip("/")
    for part in replaced:
        remove_made(spark, f"{root}/{part.name}")
    small: list[Part] = []
    total = 0
    for part in reversed([p for p in used if before is None or p.last < before]):
        files, path = _path(spark, f"{root}/{part.name}")
        size = files.getContentSummary(path).getLength()
        if part.name.startswith(MERGED) and size >= file_bytes:
            break
        small.append(part)
        total += size
    if len(small) < 2:
        return False
    rows = read_parts(spark, table_location, schema, small)
    rows = merge(rows) if merge else rows
    publish(rows.coalesce(total // file_bytes + 1), f"{root}/{MERGED}={small[-1].first}-{small[0].last}-{_next_edition(small)}")
    return True


def _next_edition(parts: list[Part]) -> int:
    return max(part.edition for part in parts) + 1


def add_rows(df: DataFrame, table_location: str, name: str) -> bool:
    """Add rows under a name of their own; False if the table has that name already."""
    return publish(df, f"{table_location.rstrip('/')}/{ADDED}={name}")


def replace_rows(df: DataFrame, table_location: str, parts: list[Part]) -> None:
    """Put ``df`` in the place of the rows of ``parts``, the first of the folders in use."""
    publish(df, f"{table_location.rstrip('/')}/{MERGED}={parts[0].first}-{parts[-1].last}-{_next_edition(parts)}")
