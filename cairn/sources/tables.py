"""Parquet tables held one per file or folder under a common location."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from cairn.session import run_folder


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch input over every core when its scan yields too few tasks.

    A table held in one or two large row groups scans as one or two tasks,
    leaving CPU-heavy steps such as payload parsing on a couple of cores.
    Only when the scan would keep at most half of the cores busy are rows
    dealt round-robin to ``defaultParallelism`` partitions, so the extra
    shuffle moves at most half a scan split a core.  Counting partitions only
    plans the scan.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > target:
        return df
    return df.repartition(target)


def written_once(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once, into a new folder of this run, and read it from there."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def held(df: DataFrame, name: str, beside: str | None = None, by: tuple[str, ...] = ()) -> Iterator[DataFrame]:
    """``df`` computed once, in a new folder of this run that is removed at the end.

    The folder is made in ``beside`` if files are to be moved from it into a table there.
    """
    spark = df.sparkSession
    path = f"{beside}/{name}-{uuid.uuid4().hex}" if beside else run_folder(spark, name)
    try:
        df.write.partitionBy(*by).parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def move_days(rows: DataFrame, location: str) -> None:
    """Move the files of ``rows``, stored by day, into such a table on the same file system."""
    jvm, conf = rows.sparkSession.sparkContext._jvm, rows.sparkSession.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path
    for uri in rows.inputFiles():
        file = path(jvm.java.net.URI(uri))
        day = path(location, file.getParent().getName())
        fs = day.getFileSystem(conf)
        fs.mkdirs(day)
        if not fs.rename(file, path(day, file.getName())):
            raise OSError(f"cannot move {uri} to {location}")


def utc_day(time: str) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    micros = f"unix_micros({time})"
    return F.expr(f"date_from_unix_date(int(({micros} - pmod({micros}, 86400000000)) div 86400000000))")


def write_days(rows: DataFrame, location: str) -> None:
    """Write new contents for the days that ``rows`` holds in its column ``day``.

    Each call is one more ``update`` of the table; files of earlier updates
    and of other days stay as they are.  One writer at a time.
    """
    spark, update = rows.sparkSession, 0
    if path_exists(spark, location):
        last = spark.read.parquet(location).agg(F.max("update")).first()[0]
        update = 0 if last is None else last + 1
    rows.withColumn("update", F.lit(update)).write.mode("append").partitionBy("update", "day").parquet(location)


def read_days(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """The rows of a table written by ``write_days``: each day as its latest update left it."""
    if not path_exists(spark, location):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(StructType([*schema, StructField("update", IntegerType())])).parquet(location)
    latest = rows.groupBy("day").agg(F.max("update").alias("update"))
    return rows.join(latest, ["day", "update"]).select(*schema.names)


def path_exists(spark: SparkSession, location: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def is_single_file(spark: SparkSession, location: str) -> bool:
    """True when ``location`` names one file rather than a folder."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def stream_parquet(spark: SparkSession, location: str, schema: StructType, **options) -> DataFrame:
    """Stream Parquet files from ``location``, a folder or a single file.

    A folder delivers every file present and every file added later.  The
    file source only watches folders, so a single file is read as its
    folder filtered to that file's name.  ``options`` pass to the source
    (``maxFilesPerTrigger`` and the like).
    """
    reader = spark.readStream.schema(schema)
    if is_single_file(spark, location):
        parent, _, name = location.rstrip("/").rpartition("/")
        reader = reader.option("pathGlobFilter", name)
        location = parent
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.parquet(location)


def stream_table(spark: SparkSession, folder: str, name: str, schema: StructType, **options) -> DataFrame:
    """Stream the Parquet table ``name`` under ``folder``."""
    return stream_parquet(spark, table_path(folder, name), schema, **options)


def raw_path(spark: SparkSession, location: str) -> str:
    """Percent-encoded path of a location, qualified, without scheme or host."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toUri().getRawPath().rstrip("/")


def raw_path_col(uri: Column) -> Column:
    """The path part of a file URI column such as ``_metadata.file_path``."""
    return F.regexp_replace(uri, r"^[^:/]+:(//[^/]*)?", "")
