"""Reading the raw tables, and the shared folder jobs write their outputs to.

Tables are Parquet datasets named ``<name>.parquet`` inside one folder; every read uses the declared
schema from :mod:`tokendesk.sources.schemas`, so Catalyst can prune columns and push filters into the
scan.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tokendesk.sources.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A written table, or no rows if nothing has been written there yet."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(place):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


class Tables:
    """Lazy accessors for the raw tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is the session's ``spark.checkpoint.dir`` (or the checkpoint folder set on the context). Jobs
    never fall back to a machine-local temporary folder: without a shared folder they stop with an
    error, because their outputs and restart state must survive the loss of any one machine.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return folder.rstrip("/")


def job_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Output folder of one job over one input folder, inside the shared folder.

    The name depends only on the job and the input folder, so a rerun finds and replaces the
    outputs of the previous run instead of adding new ones.
    """
    tag = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/tokendesk/{tag}/{job}"
