"""Scratch space for intermediate data, in a folder shared by all cluster nodes."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_WORKSPACE_SCOPES: list[list["Workspace"]] = []


def join_path(folder: str, *parts: str) -> str:
    """Join path segments with slashes, which works for both local paths and object store URIs."""
    return "/".join((folder.rstrip("/"), *parts))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors reach"
            )
        folder = tempfile.mkdtemp(prefix="quotekeep-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder and truncate its lineage. The result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` like ``checkpoint_df``, but as Parquet, for column pruning and size statistics."""
    path = Workspace(df.sparkSession).path("rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Workspace:
    """A uniquely named folder and database for the intermediate files and tables of one job."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.name = f"quotekeep_{uuid.uuid4().hex}"
        self.folder = join_path(get_shared_folder(spark), self.name)
        for scope in _WORKSPACE_SCOPES[-1:]:
            scope.append(self)

    def path(self, *parts: str) -> str:
        """Return a path inside the workspace folder."""
        return join_path(self.folder, *parts)

    def table_name(self, name: str) -> str:
        """Return the qualified name of a table in the workspace database."""
        return f"{self._database}.{name}"

    def remove(self) -> None:
        """Delete the workspace's tables and files. This invalidates any DataFrames that read them."""
        self.spark.sql(
            "DROP DATABASE IF EXISTS IDENTIFIER(:name) CASCADE",
            args={"name": self.name},
        )
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )

    @cached_property
    def _database(self) -> str:
        self.spark.sql(
            "CREATE DATABASE IDENTIFIER(:name) LOCATION :folder",
            args={"name": self.name, "folder": self.path("tables")},
        )
        return self.name


@contextmanager
def temporary_workspaces() -> Iterator[None]:
    """On exit, remove all workspaces that this process created inside the ``with`` block."""
    _WORKSPACE_SCOPES.append([])
    try:
        yield
    finally:
        for workspace in _WORKSPACE_SCOPES.pop():
            workspace.remove()
