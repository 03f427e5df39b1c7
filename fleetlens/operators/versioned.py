"""A table kept as numbered versions under one folder.

Each update writes the next version (``v000001``, ``v000002``, ...) next to
the previous ones and never modifies a version in place.  Readers take the
highest finished version, one that holds Spark's ``_SUCCESS`` mark, so an
update that broke off leaves the last good version readable.  A table object
removes versions that it wrote itself once two newer ones exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class VersionedTable:
    """Numbered Parquet versions of one table under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.written: list[int] = []
        self.version = max((n for n in self._versions() if self._finished(n)), default=0)

    def _versions(self) -> list[int]:
        """Numbers of all version folders, finished or not."""
        root = self._hadoop_path(self.path)
        if not self._files.exists(root):
            return []
        names = [status.getPath().getName() for status in self._files.listStatus(root)]
        return [int(name[1:]) for name in names if name.startswith("v") and name[1:].isdigit()]

    def _finished(self, n: int) -> bool:
        return self._files.exists(self._hadoop_path(f"{self._version_path(n)}/_SUCCESS"))

    def _version_path(self, n: int) -> str:
        return f"{self.path}/v{n:06d}"

    def table(self) -> DataFrame | None:
        """The latest version, or None before the first write."""
        if self.version == 0:
            return None
        return self.spark.read.schema(self.schema).parquet(self._version_path(self.version))

    def write_next(self, df: DataFrame) -> DataFrame:
        """Store ``df`` as the next version and return it read back."""
        following = max([self.version, *self._versions()]) + 1
        df.select(*[f.name for f in self.schema.fields]).write.mode("errorifexists").parquet(
            self._version_path(following))
        self.version = following
        self.written.append(following)
        while len(self.written) > 2:
            self._files.delete(self._hadoop_path(self._version_path(self.written.pop(0))), True)
        return self.table()
