"""Where the live job keeps its tables and checkpoints."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

#: Micro-batches (or bucket versions) that share a folder, so that readers can leave out whole generations.
GENERATION = 128


@dataclass(frozen=True)
class LiveLayout:
    """Folders of the live job's tables and checkpoints under one root.

    An output folder belongs to one set of checkpoints; start a new root for
    a new job.
    """

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    @property
    def archive(self) -> str:
        return self.table("archive")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def _numbered_folders(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers N of the ``name=N`` folders under a path, in order."""
    if not path_exists(spark, path):
        return []
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
    return sorted(int(n.removeprefix(f"{name}=")) for n in names if n.startswith(f"{name}="))


def batch_folder(table: str, number: int, name: str = "batch_id") -> str:
    """The folder of one micro-batch or version, inside its generation's folder."""
    return f"{table}/generation={number // GENERATION}/{name}={number}"


def generation_folders(spark: SparkSession, table: str, since: int = 0) -> list[str]:
    """The generations that hold batch ``since`` or later ones; older folders are not even listed."""
    found = _numbered_folders(spark, table, "generation")
    return [f"{table}/generation={n}" for n in found if n >= since // GENERATION]


def newest_number(spark: SparkSession, table: str, name: str = "batch_id") -> int:
    """The highest ``name=N`` folder of a table, also if it holds no rows; -1 without any."""
    newest = generation_folders(spark, table)[-1:]
    return max((n for folder in newest for n in _numbered_folders(spark, folder, name)), default=-1)


def complete_generation(spark: SparkSession, table: str, before: int | None = None) -> str | None:
    """The newest generation whose first micro-batch is finished and comes before batch ``before``."""
    for folder in reversed(generation_folders(spark, table)):
        first = int(folder.rpartition("=")[2]) * GENERATION
        if (before is None or first < before) and path_exists(spark, f"{batch_folder(table, first)}/_SUCCESS"):
            return folder
    return None
