"""Appending records to a log table with an acknowledgement for every part that was really written.

Each task writes its parts as files of the log and tells the driver which ones arrived. A part that can't be written
doesn't stop the others: it is missing from the acknowledgements, as a failed send is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from streamtally.sources.tables import read_parquet_or_empty

ACKNOWLEDGED = "part bigint, records bigint"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, as seen from any executor, and the path on it."""
    path = path.removeprefix("file://").removeprefix("file:")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def write_whole(table: pa.Table, path: str) -> None:
    """Write one Parquet file that appears under its name only when it is complete; a retry replaces it."""
    files, where = _open(path)
    folder, _, name = where.rpartition("/")
    files.create_dir(folder, recursive=True)
    pq.write_table(table, f"{folder}/_{name}", filesystem=files)
    files.move(f"{folder}/_{name}", where)


@dataclass
class WrittenParts(WriterCommitMessage):
    """The parts that one task wrote, with their number of records."""

    records: dict[int, int]


class AcknowledgedWriter(DataSourceArrowWriter):
    def __init__(self, options: dict[str, str]):
        self.log, self.acks, self.run = options["path"], options["acknowledgements"], options["run"]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenParts:
        written: dict[int, int] = {}
        batches = list(iterator)
        if batches:
            rows = pa.Table.from_batches(batches)
            for part in pc.unique(rows["part"]).to_pylist():
                own = rows.filter(pc.equal(rows["part"], part)).drop_columns("part")
                try:
                    write_whole(own, f"{self.log}/{self.run}-{part}.parquet")
                    written[part] = own.num_rows
                except OSError:
                    # Not acknowledged: its messages are reported as failed and can be sent again.
                    continue
        return WrittenParts(written)

    def commit(self, messages: list[WrittenParts | None]) -> None:
        records = {part: n for m in messages if m for part, n in m.records.items()}
        columns = {"part": pa.array(records.keys(), pa.int64()), "records": pa.array(records.values(), pa.int64())}
        write_whole(pa.table(columns), f"{self.acks}/{self.run}.parquet")


class AcknowledgedLog(DataSource):
    """Spark's view of the writer: format ``acknowledged_log``."""

    @classmethod
    def name(cls) -> str:
        return "acknowledged_log"

    def writer(self, schema: StructType, overwrite: bool) -> AcknowledgedWriter:
        return AcknowledgedWriter(self.options)


def append_acknowledged(records: DataFrame, log_path: str, acks_path: str, run: str) -> DataFrame:
    """Append ``records`` to the log table and return what was acknowledged: part, records.

    ``records`` has the log's columns and ``part``, a number that all rows of one file share; a part is held in memory
    while it is written. ``run`` names this append.
    """
    spark = records.sparkSession
    spark.dataSource.register(AcknowledgedLog)
    writer = records.repartition("part").write.format(AcknowledgedLog.name()).mode("append")
    writer.options(path=log_path, acknowledgements=acks_path, run=run).save()
    return read_parquet_or_empty(spark, f"{acks_path}/{run}.parquet", ACKNOWLEDGED)
