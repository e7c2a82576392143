"""Reader for trade files as they land: delimited text with a header record.

A file's text is split into records that know quotes, so a field may hold separators and line
breaks. The result has the shape of the ``trade_drops`` table that the load checks, with a
further column ``broken`` for records that are no eight fields. Spark deals the files to tasks;
a task splits one file at a time and passes its records on in batches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FIELDS = ("trade_id", "symbol", "trader_id", "trade_type", "quantity", "price", "trade_value", "timestamp")
RECORDS = (
    "source_file string, line_no int, "
    + ", ".join(f"`{name}` string" for name in FIELDS)
    + ", received_at timestamp_ntz, broken boolean"
)
#: A quoted field, in which quotes are written twice, or one without quotes up to a comma or line end.
FIELD = r'(?:"(?:[^"]|"")*+"|(?:[^",\r\n]|\r(?!\n))*+)'
#: Records of one file that are passed on at a time.
BATCH = 10_000


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Records of every delimited trade file under ``path``, all fields as text."""
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.col("value").alias("content"),
    )
    return split_records(files)


def split_records(files: DataFrame) -> DataFrame:
    """Records of files given as (source_file, received_at, content), the header left out.

    Records end with LF or CR LF; empty lines are skipped, and null content is an empty file.
    ``line_no`` is the line on which a record starts, counting every line from 1. A record is
    broken unless it has exactly eight fields, each well quoted; it then ends with its line
    and its fields are null.
    """
    record, field = re.compile(rf"({FIELD}(?:,{FIELD})*+)(\r?\n|\Z)"), re.compile(FIELD)
    width, size, names = len(FIELDS), BATCH, FIELDS

    def fields(text: str) -> list[str]:
        if '"' not in text:
            return text.split(",")
        found, at = [], 0
        while at <= len(text):
            value = field.match(text, at)
            at = value.end() + 1
            found.append(value[0][1:-1].replace('""', '"') if value[0].startswith('"') else value[0])
        return found

    def records(text: str) -> Iterator[tuple[int, list[str] | None]]:
        at, line, header = 0, 1, True
        while at < len(text):
            whole = record.match(text, at)
            if whole:
                end, values = whole.end(), fields(whole[1]) if whole[1] else []
            else:
                end, values = text.find("\n", at) + 1 or len(text), [None]
            if values and not header:
                yield line, values if len(values) == width else None
            header = header and not values
            line += text.count("\n", at, end)
            at = end

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, received, content in zip(*batch.columns, strict=True):
                rows = []
                for row in records(content.as_py() or ""):
                    rows.append(row)
                    if len(rows) == size:
                        yield listed(file, received, rows)
                        rows = []
                yield listed(file, received, rows)

    def listed(file: pa.Scalar, received: pa.Scalar, rows: list) -> pa.RecordBatch:
        broken = [values is None for _, values in rows]
        columns = zip(*(values or [None] * width for _, values in rows), strict=True) if rows else [[]] * width
        return pa.record_batch(
            {
                "source_file": pa.repeat(file, len(rows)),
                "line_no": pa.array([line for line, _ in rows], pa.int32()),
                **{name: pa.array(column, pa.string()) for name, column in zip(names, columns, strict=True)},
                "received_at": pa.repeat(received, len(rows)),
                "broken": pa.array(broken, pa.bool_()),
            }
        )

    return files.select("source_file", "received_at", "content").mapInArrow(split, RECORDS)
