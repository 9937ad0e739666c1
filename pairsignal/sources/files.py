"""Small-file operations on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession

from pairsignal.errors import MissingInputError

# Spark ignores files and folders with these prefixes.
_HIDDEN_PREFIXES = ("_", ".")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, what: str) -> None:
    """Raise ``MissingInputError`` if the path doesn't exist. ``what`` describes the input in the message."""
    if not exists(spark, path):
        raise MissingInputError(
            f"Can't find {what} at {path}. Run the stage that makes it first."
        )


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_missing_or_empty(spark: SparkSession, path: str) -> bool:
    """Return whether the path is missing or an empty folder. Hidden files count as content."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        not fs.exists(hadoop_path) or not fs.listStatusIterator(hadoop_path).hasNext()
    )


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the path as an absolute, percent-encoded URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))


def find_first_file_name(spark: SparkSession, path: str) -> str:
    """Return the first non-hidden file name at or under the path, or an empty string. Avoids a full listing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        name = entry.getPath().getName()
        if name.startswith(_HIDDEN_PREFIXES):
            continue
        if file_name := (
            find_first_file_name(spark, entry.getPath().toString())
            if entry.isDirectory()
            else name
        ):
            return file_name
    return ""


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small file. An existing file is never overwritten.

    Renames aren't atomic on object stores, so concurrent writers can still race there.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{hadoop_path.getParent().toString()}/_draft-{uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another job in the meantime.")


class ManagedFolder:
    """A uniquely named folder created by this run. These are the only paths the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.name = f"{label}-{uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._system, self._target = _resolve_hadoop_path(spark, self.path)
        if not self._system.mkdirs(self._target):
            raise OSError(f"Can't create {self.path}.")

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._target, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._system.deleteOnExit(self._target)
