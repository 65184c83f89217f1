"""Landing-file readers and writers (JSON documents, Parquet downloads)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.schemas import SNAPSHOT_SCHEMA

CORRUPT = "_corrupt_record"
INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _require(spark: SparkSession, path: str) -> None:
    """A missing folder is a wrong path or a failed mount, never an empty delivery."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no landing folder at {path}")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_path, file_mtime`` of every file below a folder; none is opened."""
    _require(spark, path)
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_modification_time").alias("file_mtime"),
        )
    )


def _with_source(rows: DataFrame, modified_from: dt.datetime | None) -> DataFrame:
    """Add each row's file and its time; older files than ``modified_from`` aren't opened."""
    found = rows.select(
        "*",
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("file_modification_time"),
    )
    return found if modified_from is None else found.where(F.col("file_modification_time") >= F.lit(modified_from))


def read_json(
    spark: SparkSession,
    path: str,
    schema: T.StructType = SNAPSHOT_SCHEMA,
    multi_line: bool = True,
    modified_from: dt.datetime | None = None,
) -> DataFrame:
    """Read JSON landing files with a declared schema, unreadable text included.

    ``multi_line`` reads files holding one indented JSON array each (every
    element is a row); otherwise one document per line.  ``unreadable`` tells
    rows that stand for text that could not be parsed; ``source_file`` and
    ``file_modification_time`` name their file.
    """
    _require(spark, path)
    full = T.StructType([*schema.fields, T.StructField(CORRUPT, T.StringType())])
    raw = (
        spark.read.schema(full)
        .option("recursiveFileLookup", "true")
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .json(path)
    )
    # Spark refuses scans whose only data column is the corrupt record, which
    # a pruned plan (a count, an emptiness check) would otherwise produce;
    # the flag also reads the first declared column to keep it in the scan.
    first = F.col(f"`{schema.fields[0].name}`").cast("string")
    in_scan = F.length(F.coalesce(first, F.col(CORRUPT), F.lit(""))) >= 0
    return _with_source(raw, modified_from).withColumn("unreadable", F.col(CORRUPT).isNotNull() & in_scan).drop(CORRUPT)


def scan_json(
    spark: SparkSession,
    path: str,
    schema: T.StructType = SNAPSHOT_SCHEMA,
    multi_line: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Rows of readable JSON landing files, and the files with text that could not be parsed.

    A broken file never fails the read; see :func:`read_json`.
    """
    raw = read_json(spark, path, schema, multi_line)
    return raw.where(~F.col("unreadable")).drop("unreadable"), raw.where("unreadable").select("source_file").distinct()


def scan_parquet(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    modified_from: dt.datetime | None = None,
) -> DataFrame:
    """Read Parquet landing files with their source file and modification time.

    ``schema``, when given, declares the columns; a missing folder is an error.
    """
    _require(spark, path)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return _with_source(reader.option("recursiveFileLookup", "true").parquet(path), modified_from)


def land_json(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write documents as JSON Lines; a rerun replaces the partitions it writes.

    JSON Lines (one document per line) keeps landing files splittable, unlike
    one indented array per file.  With ``partition_by``, each value's documents
    go to one task and one file, and all cores share the values.
    """
    if partition_by:
        # With a fixed number of tasks: by size alone, one would write all the small files.
        df = df.repartition(max(1, df.sparkSession.sparkContext.defaultParallelism), *partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.option("timestampFormat", INSTANT_FORMAT).json(path)


def land_json_by_day(df: DataFrame, days: DataFrame, path: str, day: str = "request_date") -> None:
    """Write documents as JSON Lines, one folder per day; a rerun replaces each day's folder.

    ``days`` holds every day that the run covers.  One without a document gets a
    blank line, which is no document to a reader, so nothing of an earlier run stays.
    """
    fields = F.struct(*[c for c in df.columns if c != day])
    lines = df.select(day, F.to_json(fields, {"timestampFormat": INSTANT_FORMAT}).alias("line"))
    blank = days.select(day).distinct().join(df.select(day).distinct(), day, "left_anti")
    (
        lines.unionByName(blank.withColumn("line", F.lit("")))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day)
        .text(path)
    )


def land_parquet(df: DataFrame, path: str) -> None:
    """Write rows as Parquet with microsecond timestamps, replacing ``path``."""
    spark = df.sparkSession
    key = "spark.sql.parquet.outputTimestampType"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "TIMESTAMP_MICROS")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
