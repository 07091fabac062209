"""User-defined sinks that open one connection per partition and write in bulk.

A sink class implements ``open``, ``write_rows`` and ``close`` for each partition, which run in
the tasks, and ``commit`` and ``abort`` for the whole write, which run once. ``deliver`` hands it
to Spark as a data source: only if every partition was written is the write committed, with
what ``close`` returned for the one successful attempt of each; otherwise it is aborted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from typing import Any

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType


class PartitionSink:
    """Base class of a user-defined sink; each task works on a copy of its own."""

    def begin(self, epoch_id: int) -> None:
        """Prepare the write, once, before any partition is opened."""

    def open(self, partition_id: int, epoch_id: int) -> None:
        """Connect for one partition of write number ``epoch_id``."""
        raise NotImplementedError

    def write_rows(self, rows: list[Row]) -> None:
        raise NotImplementedError

    def close(self, error: BaseException | None) -> Any:
        """Disconnect; after an error, undo what this attempt did. The result goes to ``commit``."""
        raise NotImplementedError

    def commit(self, epoch_id: int, results: list[Any]) -> None:
        """Make the rows of all partitions visible."""

    def abort(self, epoch_id: int) -> None:
        """Undo what the write has left anywhere."""


@dataclass
class PartitionWritten(WriterCommitMessage):
    result: Any


class SinkWriter(DataSourceWriter):
    def __init__(self, sink: PartitionSink, epoch_id: int, batch_size: int):
        self.sink, self.epoch_id, self.batch_size = sink, epoch_id, batch_size

    def write(self, iterator: Iterator[Row]) -> PartitionWritten:
        context = TaskContext.get()
        self.sink.open(context.partitionId() if context else 0, self.epoch_id)
        try:
            for rows in batched(iterator, self.batch_size):
                self.sink.write_rows(list(rows))
        except BaseException as error:
            self.sink.close(error)
            raise
        return PartitionWritten(self.sink.close(None))

    def commit(self, messages: list) -> None:
        self.sink.commit(self.epoch_id, [m.result for m in messages if m is not None])

    def abort(self, messages: list) -> None:
        self.sink.abort(self.epoch_id)


def deliver(df: DataFrame, sink_factory, epoch_id: int = 0, batch_size: int = 1000) -> None:
    """Write ``df`` through the sink that ``sink_factory()`` builds."""
    sink = sink_factory()
    sink.begin(epoch_id)

    class Delivery(DataSource):
        @classmethod
        def name(cls) -> str:
            return "partition_sink"

        def writer(self, schema: StructType, overwrite: bool) -> SinkWriter:
            return SinkWriter(sink, epoch_id, batch_size)

    df.sparkSession.dataSource.register(Delivery)
    df.write.format("partition_sink").mode("append").save()


class JsonLinesFileSink(PartitionSink):
    """Writes each partition to a JSON-lines file in a folder on any file system Arrow can reach.

    The files of a write are collected in a hidden folder, which is renamed to ``epoch-N`` when
    all are complete. A write that is repeated finds that folder and adds nothing.
    """

    def __init__(self, folder: str, schema: StructType):
        self.folder = folder if ":/" in folder else f"file://{folder}"
        self.names = schema.fieldNames()
        self.hidden = f"_writing-{uuid.uuid4().hex}"

    def _place(self, name: str) -> tuple[fs.FileSystem, str]:
        files, path = fs.FileSystem.from_uri(self.folder)
        return files, f"{path.rstrip('/')}/{name}"

    def begin(self, epoch_id: int) -> None:
        # Not in ``open``: a task that outlives a failed write would make the folder anew.
        files, folder = self._place(self.hidden)
        files.create_dir(folder, recursive=True)

    def open(self, partition_id: int, epoch_id: int) -> None:
        self.files, folder = self._place(self.hidden)
        self.path = f"{folder}/part-{partition_id:06d}-{uuid.uuid4().hex[:8]}.jsonl"
        self.stream = self.files.open_output_stream(self.path)

    def write_rows(self, rows: list[Row]) -> None:
        lines = [json.dumps(dict(zip(self.names, r, strict=True)), default=str) for r in rows]
        self.stream.write(("\n".join(lines) + "\n").encode())

    def close(self, error: BaseException | None) -> str:
        self.stream.close()
        if error is not None:
            self.files.delete_file(self.path)
        return self.path.rsplit("/", 1)[1]

    def commit(self, epoch_id: int, results: list[str]) -> None:
        files, hidden = self._place(self.hidden)
        final = self._place(f"epoch-{epoch_id:06d}")[1]
        if not results or files.get_file_info(final).type != fs.FileType.NotFound:
            return self.abort(epoch_id)
        for info in files.get_file_info(fs.FileSelector(hidden)):
            if info.base_name not in results:  # of an attempt that was lost with its executor
                files.delete_file(info.path)
        files.move(hidden, final)

    def abort(self, epoch_id: int) -> None:
        files, hidden = self._place(self.hidden)
        if files.get_file_info(hidden).type != fs.FileType.NotFound:
            # Renamed first: a task that is still running could add a file while the folder is emptied.
            closed = f"{hidden}-aborted"
            files.move(hidden, closed)
            files.delete_dir(closed)


def start_stream_delivery(stream: DataFrame, sink_factory, checkpoint_location: str,
                          trigger: dict | None = None, batch_size: int = 1000):
    """Deliver a stream through a user sink: each micro-batch is one write with its batch id as
    the epoch, by which a sink such as ``JsonLinesFileSink`` knows a replayed one."""

    def process(batch: DataFrame, batch_id: int) -> None:
        deliver(batch, sink_factory, epoch_id=batch_id, batch_size=batch_size)

    return (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_location)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )
