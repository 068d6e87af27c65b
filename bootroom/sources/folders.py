"""File operations that the DataFrame API doesn't provide, for any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path. Spark treats write paths as literals but read paths as globs."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def detect_line_ending(spark: SparkSession, uri: str) -> str:
    """Return the first line ending of a possibly compressed text file: CRLF, CR or LF (the default)."""
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    path = hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    stream = path.getFileSystem(hadoop_conf).open(path)
    try:
        if codec := hadoop.io.compress.CompressionCodecFactory(hadoop_conf).getCodec(
            path
        ):
            stream = codec.createInputStream(stream)
        buffer = b""
        while chunk := bytes(stream.readNBytes(1 << 14)):
            buffer = buffer[-1:] + chunk
            if match := re.search(rb"\r?\n|\r(?=[^\n])", buffer):
                return match[0].decode()
        return "\r" if buffer.endswith(b"\r") else "\n"
    finally:
        stream.close()


class Folder:
    """A directory on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._as_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the named entry exists. Checks the directory itself if ``name`` is omitted."""
        return self._files.exists(self._as_path(f"{self.path}/{name}"))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob, relative to this directory."""
        depth = pattern.count("/") + 1
        statuses = (
            self._files.globStatus(self._as_path(f"{escape_glob(self.path)}/{pattern}"))
            or []
        )
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._as_path(f"{self.path}/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file. Raises ``FileExistsError`` if it already exists."""
        target = self._as_path(f"{self.path}/{name}")
        temp_path = self._as_path(target.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._rename(temp_path, target)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry within this directory. Raises ``FileExistsError`` if the target exists."""
        target = self._as_path(f"{self.path}/{new_name}")
        self._files.mkdirs(target.getParent())
        self._rename(self._as_path(f"{self.path}/{name}"), target)

    def remove(self) -> None:
        """Delete this directory recursively."""
        self._files.delete(self._as_path(self.path), True)

    def _rename(self, source, target) -> None:
        if self._files.exists(target) or not self._files.rename(source, target):
            raise FileExistsError(target.toString())
