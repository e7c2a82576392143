"""Day tables: a run appends the rows of the days it covers, and readers see each day's latest run.

Rows lie in one folder per day and run. A run also writes one mark for every day it covers, so a
day on which nothing was found replaces an earlier day with rows. Spark makes the files of an
append visible when its job ends, marks and rows together. Nothing is ever deleted; folders of
earlier runs may be removed when they are no longer wanted.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RUN, MARK = "run", "is_mark"


def written_at(at=None) -> Column:
    """Audit time of a write: ``at`` when given (a ``datetime``), else the time of the query.

    ``localtimestamp()`` is evaluated once per query, so all rows of one
    write share it.
    """
    if at is None:
        return F.localtimestamp()
    return F.lit(at).cast("timestamp_ntz")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_or_empty(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root)


class DayTable:
    """A Parquet table of ``schema`` whose days, in the column ``day``, are replaced run by run."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, day: str = "trade_date"):
        self.spark, self.root, self.schema, self.day = spark, root.rstrip("/"), schema, day
        self.stored = StructType([*schema.fields]).add(MARK, "boolean").add(RUN, "long")

    def write(self, rows: DataFrame, days: DataFrame) -> int:
        """Append ``rows`` as the new content of ``days``; returns the run's number, which grows with time."""
        run = time.time_ns()
        marks = days.select(self.day).distinct().withColumn(MARK, F.lit(True))
        out = rows.select(*self.schema.fieldNames(), F.lit(False).alias(MARK)).unionByName(marks, allowMissingColumns=True)
        # One task per day, several for a large one, instead of a file per task and day.
        out = out.withColumn(RUN, F.lit(run)).hint("rebalance", self.day)
        out.write.mode("append").partitionBy(self.day, RUN).parquet(self.root)
        return run

    def runs(self) -> DataFrame:
        """The latest run of every covered day: one small row per day."""
        marks = read_or_empty(self.spark, self.root, self.stored).where(MARK)
        return marks.groupBy(self.day).agg(F.max(RUN).alias(RUN))

    def read(self) -> DataFrame:
        latest = self.runs().toDF("_day", "_run")
        rows = read_or_empty(self.spark, self.root, self.stored).where(~F.col(MARK))
        current = F.col(self.day).eqNullSafe(F.col("_day")) & (F.col(RUN) == F.col("_run"))
        return rows.join(F.broadcast(latest), current, "left_semi").select(*self.schema.fieldNames())

    def read_run(self, run: int) -> DataFrame:
        rows = read_or_empty(self.spark, self.root, self.stored)
        return rows.where((F.col(RUN) == run) & ~F.col(MARK)).select(*self.schema.fieldNames())
