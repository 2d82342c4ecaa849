"""Utilities for small metadata files on any file system that Spark is configured to access."""

import uuid
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Entry names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._locate("").getFileSystem(spark._jsc.hadoopConfiguration())

    def url(self, name: str) -> str:
        """Return the full path of an entry, for use with Spark readers and writers."""
        return f"{self.path}/{name}"

    def qualified_url(self, name: str) -> str:
        """Return the fully qualified path of an entry, including scheme and authority."""
        return self._fs.makeQualified(self._locate(name)).toString()

    def exists(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._fs.exists(self._locate(name))

    def is_file(self, name: str) -> bool:
        """Return whether the entry exists and is a regular file."""
        return self.exists(name) and self._fs.getFileStatus(self._locate(name)).isFile()

    def entries(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._locate(name))
        )

    def walk(self, name: str, depth: int) -> list[str]:
        """Return the sorted relative paths of the folders ``depth`` levels below a subfolder."""
        if not depth:
            return [name]
        statuses = self._fs.listStatus(self._locate(name)) if self.exists(name) else []
        subfolders = sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )
        return [
            path
            for entry in subfolders
            for path in self.walk(f"{name}/{entry}", depth - 1)
        ]

    def file_marks(self) -> dict[str, str]:
        """Recursively map each file's relative path to a size and modification time fingerprint."""
        root = self._fs.makeQualified(self._locate("")).toUri().getPath()
        files = self._fs.listFiles(self._locate(""), True)
        fingerprints = {}
        while files.hasNext():
            status = files.next()
            name = status.getPath().toUri().getPath().removeprefix(root).lstrip("/")
            fingerprints[name] = (
                f"{status.getLen()} bytes at {status.getModificationTime()}"
            )
        return dict(sorted(fingerprints.items()))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files in a subfolder."""
        return self._fs.getContentSummary(self._locate(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._locate(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or folder to its final name, which must not exist yet."""
        if self.exists(name):
            raise FileExistsError(self.url(name))
        target = self._locate(name)
        if not self._fs.exists(target.getParent()):
            self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._locate(temp_name), target):
            raise OSError(f"could not rename {self.url(temp_name)} to {self.url(name)}")

    def _locate(self, name: str):
        return self._path_class(self.url(name))


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted on application exit unless discarded earlier."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str = "scratch"):
        super().__init__(spark, f"{parent}/starloom-{purpose}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._locate(""))
        self._fs.deleteOnExit(self._locate(""))

    def discard_inner(self, url: str) -> None:
        """Recursively delete a subfolder, given its full path."""
        if not url.startswith(self.url("")):
            raise ValueError(f"{url} lies outside {self.path}")
        self._fs.delete(self._locate(url.removeprefix(self.url(""))), True)

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._fs.delete(self._locate(""), True)
        self._fs.cancelDeleteOnExit(self._locate(""))


def input_size_exceeds(df: DataFrame, threshold_bytes: int) -> bool:
    """Return whether the total size of the DataFrame's input files exceeds ``threshold_bytes``."""
    jvm = df.sparkSession._jvm
    hadoop_conf = df.sparkSession._jsc.hadoopConfiguration()
    path_class = getattr(jvm, "org.apache.hadoop.fs.Path")
    uri_class = getattr(jvm, "java.net.URI")
    paths = (path_class(uri_class(url)) for url in df.inputFiles())
    sizes = (
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )
    return any(running_total > threshold_bytes for running_total in accumulate(sizes))
