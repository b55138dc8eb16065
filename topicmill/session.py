"""Session-level helpers: reading tables, checkpointing and parallelism.

Lineage is cut with ``DataFrame.checkpoint()`` or written tables, both in
the reliable folder that the cluster names in ``spark.checkpoint.dir``. When
that setting is missing, a folder below the session's warehouse directory
(the cluster's shared table storage) is used instead; a machine-local
temporary folder is never chosen.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder.

    ``spark.checkpoint.dir`` is read from the session; the SparkContext is told
    about it if it was configured after start-up. Without it, a folder below
    ``spark.sql.warehouse.dir`` is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/topicmill-checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage.

    The result keeps the partitioning of ``df``, so a table hash-partitioned on
    a key stays co-partitioned with other tables on that key.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the reliable checkpoint folder and read it from there.

    Reading splits the table evenly over the cluster, whatever the partitioning of ``df``, and reads only the columns in use.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/topicmill-table-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Give a small, single-file input enough partitions to use the cluster.

    Large inputs are already split by the file reader, so this only shuffles
    when the input has fewer partitions than the default parallelism.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to co-partition tables."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
