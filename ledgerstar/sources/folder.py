"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a mounted disk. It doesn't have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._make_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._jvm = spark._jvm

    def uri(self) -> str:
        """Return the fully qualified URI, for programs that don't know Spark's default file system."""
        return self._fs.makeQualified(self._root).toUri().toASCIIString()

    def names(self) -> list[str]:
        """List file and subfolder names in sorted order, without recursing."""
        if not self._fs.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )

    def has(self, name: str) -> bool:
        return self._fs.exists(self._make_path(self._root, name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._make_path(self._root, name)).getLength()

    def count_files(self, name: str) -> int:
        """Count the files under a folder recursively, excluding its ``_SUCCESS`` marker."""
        file_count = self._fs.getContentSummary(
            self._make_path(self._root, name)
        ).getFileCount()
        return file_count - self.has(f"{name}/_SUCCESS")

    def is_folder(self, name: str) -> bool:
        return self._fs.getFileStatus(self._make_path(self._root, name)).isDirectory()

    def remove(self, name: str) -> None:
        self._fs.delete(self._make_path(self._root, name), True)

    def read_start(self, name: str, num_bytes: int) -> bytes:
        """Read the first ``num_bytes`` of a file, decompressing it if its extension matches a codec."""
        path = self._make_path(self._root, name)
        codec = self._codecs().getCodec(path)
        stream = self._fs.open(path)
        try:
            return bytes(
                (codec.createInputStream(stream) if codec else stream).readNBytes(
                    num_bytes
                )
            )
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._make_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. An existing file is never overwritten."""
        temp_path = self._make_path(self._root, f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(
            temp_path, self._make_path(self._root, name)
        ):
            raise FileExistsError(
                f"{self.path}/{name} was written by another job in the meantime"
            )

    def _codecs(self):
        return getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._fs.getConf())
