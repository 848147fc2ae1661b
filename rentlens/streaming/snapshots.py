"""Tables keyed by listing id, kept up to date from a stream of snapshots.

The newest scrape of a listing wins. Each micro-batch writes its own newest rows
as a part of the table. Parts are merged once newer ones have grown to about their
size, so a small batch writes little, however large the table is, and a table of n
rows has about log(n) parts, which readers merge. Spark marks a part as finished
once all its files are in place, and only finished parts are read, so a batch
arrives whole or not at all. A batch that runs again after a stop starts from the
parts before it and gives the same rows. No rows are kept in the state of the stream.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rentlens.session import work_path
from rentlens.sources.schemas import SCHEMAS
from rentlens.sources.tables import latest_snapshots

#: Files in a micro-batch.
FILES_PER_BATCH = 1000
#: A part is merged into newer ones that have at least this share of its bytes together.
MERGE_SHARE = 0.5


def snapshot_stream(spark: SparkSession, base_dir: str, table: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The landed table, one file or a folder of part files, read as a stream
    of files in stored order with its declared schema."""
    return folder_stream(spark, f"{base_dir}/{{{table}}}.parquet", table, files_per_batch)


def folder_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """Snapshots landing as parquet files in ``folder``, one batch per
    ``files_per_batch`` files."""
    return spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


@dataclass
class StreamPaths:
    """Where a streaming job keeps its progress, its table and its model."""

    checkpoint: str
    table: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamPaths":
        root = work_path(spark, "streams", name, unique=True)
        return cls(f"{root}/checkpoint", f"{root}/table")


def finished(spark: SparkSession, pattern: str) -> list[str]:
    """The folders under ``pattern`` that Spark has finished writing."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    return [status.getPath().getParent().toString() for status in found]


class Part(NamedTuple):
    """Newest rows of the batches ``first`` to ``last``."""

    first: int
    last: int
    path: str


def stored_parts(spark: SparkSession, paths: StreamPaths, before: int | None = None) -> list[Part]:
    """The finished parts that make up the table, newest first, or those that
    made it up before batch ``before``. A merged part stands for all it was merged from."""
    made = []
    for path in finished(spark, f"{paths.table}/batches=*/attempt=*"):
        first, last = path.rsplit("batches=", 1)[1].split("/")[0].split("-")
        if before is None or int(last) < before:
            made.append(Part(int(first), int(last), path))
    parts: list[Part] = []
    for part in sorted(made, key=lambda p: (-p.last, p.first, p.path)):
        if not parts or part.last < parts[-1].first:
            parts.append(part)
    return parts


def stored_rows(spark: SparkSession, parts: list[Part], schema: StructType) -> DataFrame:
    """The newest row of every listing in ``parts``."""
    if not parts:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*[part.path for part in parts])
    return rows if len(parts) == 1 else latest_snapshots(rows)


def _folder(spark: SparkSession, path: str):
    """A folder and the file system it is on."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def _bytes(spark: SparkSession, part: Part) -> int:
    folder, files = _folder(spark, part.path)
    return files.getContentSummary(folder).getLength()


def merge_to_end(stream: DataFrame, paths: StreamPaths, name: str) -> DataFrame:
    """Merge everything available of ``stream`` (``id``, ``last_scraped`` and any
    other columns) into the table, and return the table. Parts that this run
    wrote and merged are deleted once the batch that merged them is over."""
    written: set[str] = set()
    merged: list[Part] = []

    def write(rows: DataFrame, first: int, last: int) -> Part:
        part = Part(first, last, f"{paths.table}/batches={first}-{last}/attempt={uuid.uuid4().hex}")
        written.add(part.path)
        rows.write.parquet(part.path)
        return part

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        while merged:
            path = merged.pop().path
            if path in written:
                folder, files = _folder(spark, path)
                files.delete(folder, True)
        newest = [write(latest_snapshots(batch), batch_id, batch_id)]
        size = _bytes(spark, newest[0])
        for part in stored_parts(spark, paths, before=batch_id):
            more = _bytes(spark, part)
            if size < MERGE_SHARE * more:
                break
            newest.append(part)
            size += more
        if len(newest) > 1:
            write(stored_rows(spark, newest, batch.schema), newest[-1].first, batch_id)
            merged.extend(newest)

    query = (
        stream.writeStream.queryName(name).option("checkpointLocation", paths.checkpoint)
        .foreachBatch(merge).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return stored_rows(stream.sparkSession, stored_parts(stream.sparkSession, paths), stream.schema)
