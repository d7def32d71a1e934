"""Session-level helpers: where jobs keep lineage cuts, saved tables and models."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# One id per process: folders that jobs of this run share (such as a model saved by one
# job and reloaded by another) live under it, so a run only ever replaces its own files.
RUN_ID = uuid.uuid4().hex[:12]


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables, models and streaming checkpoints below it, so every executor
    can reach them.  Only a local-mode session without the setting gets a private folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripwright-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def job_path(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A path below the shared root.

    ``fresh`` adds a unique leaf so calls never collide; otherwise the path is stable within
    this run (under ``RUN_ID``), for outputs that later jobs of the same run read back.
    """
    leaf = [uuid.uuid4().hex] if fresh else []
    return "/".join([shared_root(spark), "tripwright", RUN_ID, *parts, *leaf])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder of data files is there; any failure other than a missing path is raised."""
    try:
        spark.read.text(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def open_store(location: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a location that Spark reads, for tasks that write files of their own."""
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1) if location.startswith("s3a://") else location)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (survives executor loss)."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession) -> None:
    """Give the executors' Python workers a copy of this package, once per Spark application.

    Jobs with Python functions call it, so a cluster needs no installation of the package.
    """
    sc = spark.sparkContext
    name = __name__.partition(".")[0]
    if not any(f.endswith(f"/{name}.zip") for f in sc.listFiles):
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        sc.addPyFile(shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix=f"{name}-"), name), "zip", root, name))


def table_path(sf_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table from a data folder."""
    return spark.read.parquet(table_path(sf_dir, name))
