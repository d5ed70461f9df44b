"""File operations using the Hadoop FileSystem API, so they work on any file system that Spark can write to."""

import json
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(self._conf)

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @property
    def uri(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    @property
    def parent(self) -> str:
        return self.uri.rpartition("/")[0]

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes, computed recursively for a directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def data_files(self) -> list[str]:
        """Return the sorted paths of the directory's entries, excluding marker and hidden files."""
        paths = (
            status.getPath().toString() for status in self._fs.listStatus(self._path)
        )
        return sorted(
            path
            for path in paths
            if not path.rpartition("/")[2].startswith(_HIDDEN_PREFIXES)
        )

    def first_data_file(self) -> str | None:
        """Return the name of one top-level data file, or None, without listing the entire directory."""
        if self.is_folder():
            files = self._fs.listFiles(self._path, False)
            while files.hasNext():
                if not (name := files.next().getPath().getName()).startswith(
                    _HIDDEN_PREFIXES
                ):
                    return name
        return None

    def read_json(self) -> dict | None:
        """Parse a small JSON file, or return None if it does not exist."""
        if not self.exists():
            return None
        with closing(self._fs.open(self._path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_json(self, content: dict) -> None:
        """Write a small JSON file via a temporary file and rename, so readers never see a partial write."""
        temp_file = Location(self.spark, f"{self.parent}/_draft-{uuid.uuid4().hex}")
        with closing(self._fs.create(temp_file._path)) as stream:
            stream.write(bytearray(json.dumps(content, indent=1, default=str).encode()))
        temp_file.publish_as(self)

    def publish_as(self, target: "Location") -> None:
        """Rename a fully written file to `target`, overwriting any existing file."""
        if not target.exists() and self._fs.rename(self._path, target._path):
            return
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._java("org.apache.hadoop.fs.FileContext").getFileContext(
            self._fs.getUri(), self._conf
        )
        file_context.rename(
            self._fs.makeQualified(self._path),
            self._fs.makeQualified(target._path),
            options,
        )


class OwnFolder(Location):
    """A uniquely named directory owned by its creator. This is the only `Location` type that can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion on application exit. It must already exist."""
        self._fs.deleteOnExit(self._path)

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()
