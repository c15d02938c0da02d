"""File operations not covered by the DataFrame API, for any file system in the cluster's Hadoop configuration.

None of these operations delete or overwrite files.
"""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on shared storage. Names passed to its methods are relative to this directory."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()
        self._path_class = self._java("org.apache.hadoop.fs.Path")
        self._fs = self._path_class(self.location).getFileSystem(self._conf)

    def path(self, name: str) -> str:
        """Return the full path of a file or subdirectory."""
        return f"{self.location}/{name}"

    def uri(self) -> str:
        """Return the fully qualified URI, for readers that do not know the cluster's default file system."""
        return (
            self._fs.makeQualified(self._path_class(self.location))
            .toUri()
            .toASCIIString()
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted base names of the entries that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._resolve(pattern)) or []
        ]

    def last(self, pattern: str) -> str | None:
        """Return the base name of the last glob match, or None, without fetching the other matches from the JVM."""
        matches = self._fs.globStatus(self._resolve(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._resolve(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._resolve(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(self.path(name))

    def parquet_columns(self, name: str) -> set[str] | None:
        """Return the dotted column paths of a Parquet table, or None if it has no data files yet.

        Like Spark's schema inference, this reads the footer of a single file, but it does not launch a Spark job.
        """
        data_file = self._first_data_file(name)
        if data_file is None:
            return None
        input_file = self._java(
            "org.apache.parquet.hadoop.util.HadoopInputFile"
        ).fromStatus(data_file, self._conf)
        reader = self._java("org.apache.parquet.hadoop.ParquetFileReader").open(
            input_file
        )
        try:
            paths = reader.getFileMetaData().getSchema().getPaths().toArray()
        finally:
            reader.close()
        paths_str = self._java("java.util.Arrays").deepToString(paths)
        return {path.replace(", ", ".") for path in paths_str[2:-2].split("], [")}

    def _first_data_file(self, name: str):
        if not self._fs.exists(self._resolve(name)):
            raise FileNotFoundError(self.path(name))
        entries = self._fs.listStatusIterator(self._resolve(name))
        while entries.hasNext():
            entry = entries.next()
            child_name = entry.getPath().getName()
            if not child_name.startswith(("_", ".")):
                data_file = (
                    entry
                    if entry.isFile()
                    else self._first_data_file(f"{name}/{child_name}")
                )
                if data_file is not None:
                    return data_file
        return None

    def _resolve(self, name: str):
        return self._path_class(self.path(name))

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)
