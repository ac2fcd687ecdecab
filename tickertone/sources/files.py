"""File system operations that the DataFrame API doesn't provide."""

from collections.abc import Iterator
from urllib.parse import quote, urlsplit

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path as Spark would, so that it resolves to the same location on executors."""
    return (
        path if urlsplit(path).scheme else HadoopFileSystem(spark, path).qualified(path)
    )


def resolve_filesystem(url: str) -> tuple[FileSystem, str]:
    """Resolve a qualified path to a PyArrow file system and path, for use on executors."""
    if not urlsplit(url).scheme:
        raise ValueError(
            f"{url} has no scheme, so each machine would look on its own disk"
        )
    return FileSystem.from_uri(quote(url, safe=":/@"))


def read_bytes(url: str) -> bytes:
    """Read the contents of a file, for use on executors."""
    fs, path = resolve_filesystem(url)
    with fs.open_input_stream(path) as stream:
        return stream.read()


class HadoopFileSystem:
    """Wraps the Hadoop file system for a path, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names visible to Spark, or ``[]`` if the directory is missing."""
        return sorted(self._visible(directory))

    def is_empty(self, directory: str) -> bool:
        """Return whether the directory has no visible entries. Listing stops at the first one."""
        return not any(self._visible(directory))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        destination = self._path(target)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._path(source), destination):
            raise OSError(f"Could not move {source} to {target}")

    def remove(self, directory: str) -> None:
        """Recursively delete a directory.

        Use only on a uniquely named directory that the caller has just created.
        """
        self._system.delete(self._path(directory), True)

    def marker(self, directory: str) -> str | None:
        """Return the value last stored in the directory by ``set_marker``, if any."""
        return next(iter(self.names(directory)), None)

    def set_marker(self, directory: str, value: str) -> None:
        """Store a short value as the name of a directory's only file, so updates are atomic."""
        if (old_value := self.marker(directory)) is None:
            self.write_text(f"{directory}/{value}", "")
        elif old_value != value:
            self.move(f"{directory}/{old_value}", f"{directory}/{value}")

    def _visible(self, directory: str) -> Iterator[str]:
        if self.exists(directory):
            entries = self._system.listStatusIterator(self._path(directory))
            while entries.hasNext():
                if not (name := entries.next().getPath().getName()).startswith(
                    ("_", ".")
                ):
                    yield name
