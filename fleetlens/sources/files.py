"""Text files with names that other programs expect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def move_day_files(lines: DataFrame, output: str, names: Sequence[str]) -> None:
    """Write lines (day, file, line) as ``<output>/<day>/<name>.txt``, ``file`` being the place in ``names``.

    All lines of a file must lie in one partition, in order.  Tasks write the
    files side by side; here they are only renamed.  An existing output folder is
    an error.
    """
    lines.select("day", "file", "line").write.mode("errorifexists").partitionBy("day", "file").text(output)
    jvm, settings = lines.sparkSession._jvm, lines.sparkSession._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path
    storage = path(output).getFileSystem(settings)
    for status in storage.globStatus(path(f"{output}/day=*/file=*/part-*")) or []:
        written = status.getPath()
        day, file = (folder.getName().split("=")[1] for folder in (written.getParent().getParent(), written.getParent()))
        storage.mkdirs(path(f"{output}/{day}"))
        if not storage.rename(written, path(f"{output}/{day}/{names[int(file)]}.txt")):
            raise OSError(f"cannot rename {written}")
    for folder in storage.globStatus(path(f"{output}/day=*")) or []:
        storage.delete(folder.getPath(), True)  # written above and empty now
