"""File operations used by the table classes, on any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or local disk. Paths are relative to it, or full URIs."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(root)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the folder's fully qualified URI."""
        return str(self._system.makeQualified(self._root))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        if (statuses := self._system.globStatus(self._resolve(pattern))) is None:
            return []
        # Join the paths in the JVM; fetching them individually takes several Py4J calls each.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in joined_paths.splitlines()
        )

    def sizes(self, pattern: str) -> list[int]:
        """Return the size in bytes of each file that matches a glob pattern."""
        return [
            status.getLen()
            for status in self._system.globStatus(self._resolve(pattern)) or []
        ]

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._system.exists(self._resolve(path))

    def is_file(self, path: str) -> bool:
        """Return whether the path exists and is a file."""
        return self._system.isFile(self._resolve(path))

    def make_folder(self, path: str) -> None:
        """Create an empty folder."""
        self._system.mkdirs(self._resolve(path))

    def read_text(self, path: str) -> str:
        """Read a small file as text."""
        with closing(self._system.open(self._resolve(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small binary file, failing if it already exists."""
        with closing(self._system.create(self._resolve(path), False)) as stream:
            stream.write(bytearray(content))

    def rename(self, path: str, new_path: str) -> None:
        """Move a file or folder, failing if the target already exists."""
        target = self._resolve(new_path)
        if self._system.exists(target):
            raise FileExistsError(f"{target} is in the way")
        if not self._system.exists(parent := target.getParent()):
            self._system.mkdirs(parent)
        if not self._system.rename(self._resolve(path), target):
            raise OSError(f"could not move {self._resolve(path)} to {target}")

    def delete(self, path: str) -> None:
        """Delete a file or folder recursively."""
        self._system.delete(self._resolve(path), True)

    def _resolve(self, path: str):
        return self._new_path(self._root, path)
