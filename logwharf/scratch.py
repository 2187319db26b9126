"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from logwharf.storage import Folder, unique_name


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may leave it unset, and gets one of its own."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that the whole cluster shares"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="logwharf-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{unique_name(prefix)}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield the path of a scratch directory that is deleted on exit."""
    checkpoint_folder = Folder(spark, get_checkpoint_dir(spark))
    with checkpoint_folder.draft("temporary") as name:
        yield checkpoint_folder.path_of(name)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute ``df`` once and truncate its lineage. The files are retained, as the result may be read at any time."""
    return _write_and_read_back(df, new_scratch_path(df.sparkSession, prefix))


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but as a context manager that deletes the files on exit."""
    with temporary_folder(df.sparkSession) as path:
        yield _write_and_read_back(df, path)


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
