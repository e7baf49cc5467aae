"""File and directory operations using Spark's Hadoop file system configuration."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        # Hadoop would parse the start of a relative path such as `Re: quote.eml` as a URI scheme.
        normalized_path = re.sub(r"\A(?=[^/:]*:(?!/))", "./", str(path))
        self._path = spark._jvm.org.apache.hadoop.fs.Path(normalized_path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        return self._system.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def total_bytes(self) -> int:
        return self._system.getContentSummary(self._path).getLength()

    def read_bytes(self) -> bytes:
        with closing(self._system.open(self._path)) as file:
            return bytes(file.readAllBytes())

    def publish(self, content: bytes) -> bool:
        """Atomically create the file unless it already exists. Return whether it was created."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._system.create(temp_path, False)) as file:
            file.write(content)
        return not self.exists() and self._system.rename(temp_path, self._path)

    def create_folder(self) -> None:
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
