"""Exchange files and table versions on shared storage.

CSV exchange files are UTF-8 with a byte-order mark, a header and an empty
field for NULL. Spark writes a folder of part files, each a complete CSV file
with its own header, so a large table is written by many tasks in parallel.

Table versions are written to a fresh location under the job's output folder,
so a version being read is never overwritten; the previous version stays
until the new write has succeeded.
"""

from __future__ import annotations

import os
import re
import time
import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "\ufeff"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    ``spark.checkpoint.dir`` is read from the session. When it is unset, a session
    on one machine uses a folder under the SQL warehouse location; on a cluster,
    whose machines don't share local folders, the setting is required.
    """
    conf = spark.conf
    path = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        path = os.path.join(warehouse, "quadra-checkpoints")
        try:
            conf.set("spark.checkpoint.dir", path)
        except Exception:
            # Some deployments refuse core settings at runtime; the context's
            # checkpoint folder below is what the jobs rely on.
            pass
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share or overwrite folders."""
    return os.path.join(shared_dir(spark), "outputs", job, uuid.uuid4().hex)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new folder of ``job`` and read back, for rows that several steps read."""
    path = new_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _to_text_columns(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampNTZType):
            c = F.date_format(c, TIMESTAMP_FORMAT)
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, DATE_FORMAT)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = c.cast("string")
        cols.append(c.cast("string").alias(f.name))
    return df.select(cols)


def write_csv(df: DataFrame, path: str, sep: str = ";", header: list[str] | None = None) -> None:
    """Write ``df`` as headered CSV with a BOM, replacing ``path``.

    ``header`` renames the columns in order (exchange files use their own
    column names). Fields holding the separator, quotes or line breaks are
    quoted with doubled quotes; NULL and empty text both become empty fields.
    """
    names = header or df.columns
    out = _to_text_columns(df).toDF(*names)
    out = out.withColumnRenamed(names[0], BOM + names[0])
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";") -> DataFrame:
    """Read a headered CSV with a BOM into ``schema``, by position, without inference.

    Empty fields become NULL. Quoted fields may hold line breaks. A field that does
    not fit its column's type fails the read.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("enforceSchema", True)
        .schema(text_schema)
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        c = F.nullif(F.col(f.name), F.lit(""))
        if isinstance(f.dataType, T.TimestampNTZType):
            c = F.to_timestamp_ntz(c, F.lit(TIMESTAMP_FORMAT))
        elif isinstance(f.dataType, T.DateType):
            c = F.to_date(c, DATE_FORMAT)
        elif not isinstance(f.dataType, T.StringType):
            c = F.when(c.isNotNull() & c.try_cast(f.dataType).isNull(), F.raise_error(F.concat(F.lit(f"{f.name} cannot be read from: "), c))).otherwise(
                c.try_cast(f.dataType))
        cols.append(c.alias(f.name))
    return raw.select(cols)


def write_table_version(df: DataFrame, path: str, partition_by: str | None = None) -> str:
    """Write ``df`` as a new Parquet table version at ``path`` (which must be new)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path


class Version(NamedTuple):
    """One published version of a table; ``batch_id`` is the last stream batch it holds, if it comes from a stream."""

    path: str
    published_at: int
    batch_id: int | None


_RECORD = "path string, published_at long, batch_id long"


def new_version_path(folder: str) -> str:
    """Where the next version of the table in ``folder`` is to be written."""
    return os.path.join(folder, "versions", uuid.uuid4().hex)


def record_version(spark: SparkSession, folder: str, path: str, batch_id: int | None = None) -> str:
    """Make what was written to ``path`` the current version of the table in ``folder``."""
    row = (path, time.time_ns(), batch_id)
    spark.createDataFrame([row], _RECORD).coalesce(1).write.mode("append").parquet(os.path.join(folder, "published"))
    return path


def publish_version(df: DataFrame, folder: str, batch_id: int | None = None) -> str:
    """Write ``df`` as the new current version of the table in ``folder``.

    The version is complete before a row naming it is appended to the folder's record,
    so readers see the old version or the new one, and neither is ever rewritten.
    """
    return record_version(df.sparkSession, folder, write_table_version(df, new_version_path(folder)), batch_id)


def current_version(spark: SparkSession, folder: str) -> Version | None:
    """The current version of the table in ``folder``; None before the first."""
    try:
        record = spark.read.schema(_RECORD).parquet(os.path.join(folder, "published"))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    newest = record.agg(F.max(F.struct("published_at", "path", "batch_id")).alias("v")).first()["v"]
    return Version(newest["path"], newest["published_at"], newest["batch_id"]) if newest else None


def published_dir(spark: SparkSession, table: str) -> str:
    """The folder in which a job keeps the versions of ``table``, the same for every run."""
    return os.path.join(shared_dir(spark), "published", table)


def read_table_version(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table version back with ``schema``'s columns and order."""
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
