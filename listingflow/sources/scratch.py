"""Locations for intermediate tables, under the cluster's shared checkpoint folder.

Intermediate results that must be materialised (to fix sampled range bounds or to
cut a long lineage) are written as Parquet tables below ``spark.checkpoint.dir``,
the folder every executor can reach. The library never picks a machine-local
folder; the session must name a shared one.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Texts take about half the room that they take with Spark's default codec.
CODEC = "zstd"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors")
    return root.rstrip("/")


def new_location(spark: SparkSession, label: str) -> str:
    """A fresh, unused path below the checkpoint folder for one run's intermediate table."""
    return f"{checkpoint_root(spark)}/listingflow/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    This fixes nondeterministic parts of a plan (sampled range bounds, row
    positions) so that every later action sees the same rows, and it survives
    executor loss because the files live on shared storage.
    """
    spark = df.sparkSession
    path = new_location(spark, label)
    df.write.parquet(path, compression=CODEC)
    return spark.read.schema(df.schema).parquet(path)


def materialize_by(df: DataFrame, key: str, label: str, groups: int | None = None) -> DataFrame:
    """Like ``materialize``, in a table bucketed by ``key``: rows are later grouped and joined by it where they lie.

    Files hold rows by column and packed, so they take much less room on this way than in a shuffle. Each task
    writes a file for each of its ``groups`` (default: one for each core). Tables with equal ``groups`` are joined
    without a shuffle. The catalog knows the table only until its files are found.
    """
    spark = df.sparkSession
    groups = groups or spark.sparkContext.defaultParallelism
    name = f"spark_catalog.default.{label.replace('-', '_')}_{uuid.uuid4().hex}"
    df.write.format("parquet").bucketBy(groups, key).options(path=new_location(spark, label), compression=CODEC).saveAsTable(name)
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")
