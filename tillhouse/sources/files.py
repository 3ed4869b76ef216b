"""File operations and size statistics that the DataFrame API lacks. This is the only module that calls into the JVM."""

import uuid

from pyspark.sql import DataFrame, SparkSession

_MAX_LINE_BYTES = 2**16


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of ``df`` from the file listing, without running a job.

    An input whose size is unknown to Spark is treated as larger than any threshold.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to decide whether to broadcast ``df``. It accounts for column pruning."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


class Folder:
    """A folder on HDFS, an object store or a local disk. It does not have to exist yet.

    Names and glob patterns are relative to the folder and may include subfolders.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop = spark._jvm.org.apache.hadoop
        self._hadoop_path = self._hadoop.fs.Path
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute_path(self) -> str:
        """Return the fully qualified path, including the scheme, so it resolves identically for every reader."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def holds(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._fs.exists(self._child(name))

    def matching(self, pattern: str, last: int | None = None) -> list[str]:
        """List relative paths matching a glob pattern in ascending order. ``last`` keeps only the last N matches."""
        statuses = self._fs.globStatus(self._child(pattern)) or ()
        depth = pattern.count("/") + 1
        indices = range(len(statuses))[-last if last else 0 :]
        return [
            "/".join(statuses[i].getPath().toString().split("/")[-depth:])
            for i in indices
        ]

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self, name: str) -> str:
        """Return the first line of a plain or compressed text file without its BOM, or an empty string for an empty file."""
        path = self._child(name)
        line = self._hadoop.io.Text()
        codec = self._hadoop.io.compress.CompressionCodecFactory(
            self._fs.getConf()
        ).getCodec(path)
        stream = self._fs.open(path)
        try:
            reader = self._hadoop.util.LineReader(
                codec.createInputStream(stream) if codec else stream
            )
            reader.readLine(line, _MAX_LINE_BYTES, _MAX_LINE_BYTES)
        finally:
            stream.close()
        return line.toString().removeprefix("\ufeff")

    def create(self, name: str, content: bytes) -> None:
        """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"{name}.draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.holds(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def delete(self, name: str) -> None:
        """Recursively delete a subfolder. Use only on folders the caller created."""
        self._fs.delete(self._child(name), True)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
