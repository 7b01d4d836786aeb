"""Stage intermediate results in the cluster's shared checkpoint folder.

Materializing a DataFrame protects it from executor loss, truncates its lineage, enables column pruning downstream
and gives the planner accurate size statistics.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import StorageError
from tillhouse.session import is_single_process
from tillhouse.sources.folders import HadoopFileSystem


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else the session's warehouse if all tasks can reach that."""
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not is_single_process(spark):
        raise StorageError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return warehouse_dir.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an application-scoped folder for data that a lazily evaluated result still depends on."""
    parent = get_shared_folder(spark)
    return HadoopFileSystem(spark, parent).session_folder(parent, "tillhouse")


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder, deleted on exit, for data that only the running job reads."""
    parent = get_shared_folder(spark)
    with HadoopFileSystem(spark, parent).temporary_folder(
        parent, "tillhouse"
    ) as folder:
        yield folder


def stage(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet under ``scratch_dir`` (a new scratch folder by default) and read it back."""
    spark = df.sparkSession
    path = f"{scratch_dir or create_scratch_folder(spark)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
