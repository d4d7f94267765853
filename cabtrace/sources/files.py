"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_HIDDEN_PREFIXES = ("_", ".")


class Location:
    """A file or directory on the Hadoop file system that Spark resolves for its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified, URL-encoded URI."""
        return self._system.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._path).isFile()

    def folder_depth(self) -> int:
        """Count the path components, including any host, of this directory or this file's parent."""
        path = self._system.makeQualified(self._path)
        is_dir = self.exists() and not self.is_file()
        return path.depth() + bool(path.toUri().getAuthority()) - (not is_dir)

    def is_complete(self) -> bool:
        """Return whether this directory has the ``_SUCCESS`` marker of a completed Spark write."""
        return (self / "_SUCCESS").exists()

    def holds_input_of(self, df: DataFrame) -> bool:
        """Return whether the DataFrame reads this file or any file under this directory."""
        if not self.exists():
            return False
        # Transferring a single string from the JVM is much faster than transferring a long list.
        input_files = self._spark._jvm.org.apache.hadoop.util.StringUtils.arrayToString(
            df._jdf.inputFiles()
        )
        raw_path = self._system.makeQualified(self._path).toUri().getRawPath()
        return re.search(re.escape(raw_path) + "(/|,|$)", input_files) is not None

    def names(self) -> list[str]:
        """List the entry names in this directory, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        jvm = self._spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._path)
        )
        if not len(paths):
            return []
        # As in `holds_input_of`, fetch the paths from the JVM as one string: "{folder/a,folder/b}".
        joined_paths = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        names = f",{joined_paths[1:-1]}".split(
            f",{paths[0].toString().rpartition('/')[0]}/"
        )[1:]
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each non-hidden file in this directory."""
        entries = (
            (status.getPath().getName(), status)
            for status in self._system.listStatus(self._path)
        )
        return {
            name: status.getLen()
            for name, status in entries
            if not name.startswith(_HIDDEN_PREFIXES)
        }

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        """Atomically create a file, or return False if it exists. Only one concurrent writer succeeds."""
        staging_file = Location(self._spark, self.path.rpartition("/")[0]).draft()
        staging_file.write_text(text)
        try:
            staging_file.publish_as(self)
        except FileExistsError:
            staging_file.discard()
            if not self.exists():
                raise
            return False
        return True

    def draft(self) -> "Location":
        """Return a unique, hidden staging path in this directory, to be committed with `publish_as`."""
        return self / f"_draft_{uuid.uuid4().hex}"

    def publish_as(self, target: "Location") -> None:
        """Publish the content by atomically renaming it to ``target``, which must not exist."""
        if self._system.getUri().getScheme() == "file" and self.is_file():
            # A local rename would overwrite a concurrently created file, whereas a hard link fails.
            os.link(*(location._path.toUri().getPath() for location in (self, target)))
            self.discard()
        elif target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(
                f"could not publish {target.path}; is another writer running?"
            )

    def make_temporary_folder(self) -> None:
        """Create a directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def discard(self) -> None:
        """Recursively delete this path. Use only on paths the caller wrote earlier in this run."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)

    def stream_path(self) -> str:
        """Return a path for a file stream source, which accepts a directory or glob but not a plain file."""
        if not self.is_file():
            return self.path
        escaped = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path[:-1])
        return f"{escaped}[{self.path[-1]}]"
