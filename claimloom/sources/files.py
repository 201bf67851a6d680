"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection
from dataclasses import dataclass
from functools import cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def children(self, folder: str, pattern: str = "*") -> list[str]:
        """Return the sorted names in ``folder`` that match the glob ``pattern``; empty if the folder is missing."""
        escaped_folder = re.sub(r"([][{}*?\\])", r"\\\1", folder)
        entries = (
            self._hadoop.globStatus(self._path(f"{escaped_folder}/{pattern}")) or []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def sizes_and_times(self, folder: str) -> dict[str, tuple[int, int]]:
        """Map each name in ``folder`` to its size and modification time, using a single listing."""
        entries = self._hadoop.listStatus(self._path(folder))
        return {
            entry.getPath().getName(): (entry.getLen(), entry.getModificationTime())
            for entry in entries
        }

    def set_time(self, path: str, mtime_ms: int) -> None:
        self._hadoop.setTimes(self._path(path), mtime_ms, -1)

    def total_size(self, folder: str) -> int:
        return self._hadoop.getContentSummary(self._path(folder)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a small file atomically, so that readers never see a partial write."""
        staging_path = f"{path}.pending"
        stream = self._hadoop.create(self._path(staging_path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.publish(staging_path, path)

    def publish(self, staging_path: str, path: str) -> None:
        """Rename a fully written file or folder to its final path."""
        self._hadoop.mkdirs(self._path(path).getParent())
        if not self._hadoop.rename(self._path(staging_path), self._path(path)):
            raise OSError(f"could not create {path}")

    def make_folder(self, folder: str) -> None:
        self._hadoop.mkdirs(self._path(folder))

    def remove_folder(self, folder: str) -> None:
        self._hadoop.delete(self._path(folder), True)

    def remove_on_exit(self, path: str) -> None:
        self._hadoop.deleteOnExit(self._path(path))


def file_bytes(frame: DataFrame) -> int:
    """Return the total size in bytes of the input files of ``frame``."""
    return sum(size for size, _ in _get_input_file_stats(frame).values())


def _get_input_file_stats(frame: DataFrame) -> dict[str, tuple[int, int]]:
    """Map each input file path of ``frame`` to its size and modification time."""
    list_folder = cache(
        lambda folder: FileSystem(frame.sparkSession, folder).sizes_and_times(folder)
    )
    path_parts = (unquote(path).rpartition("/") for path in frame.inputFiles())
    return {
        f"{folder}/{name}": list_folder(folder)[name] for folder, _, name in path_parts
    }


@dataclass(frozen=True)
class TableFiles:
    """A table and its input files, keyed by a fingerprint of their path, size and modification time."""

    table: DataFrame
    paths: dict[str, str]

    @classmethod
    def of(cls, df: DataFrame) -> TableFiles:
        file_stats = _get_input_file_stats(df).items()
        return cls(
            df,
            {
                hashlib.sha256(repr(entry).encode()).hexdigest()[:20]: entry[0]
                for entry in file_stats
            },
        )

    @property
    def stamps(self) -> list[str]:
        return sorted(self.paths)

    def split(self, seen_fingerprints: Collection[str]) -> tuple[DataFrame, DataFrame]:
        """Split the table into rows from previously seen Parquet files and rows from new or changed ones."""
        return self._rows(self.paths.keys() & seen_fingerprints), self._rows(
            self.paths.keys() - seen_fingerprints
        )

    def _rows(self, fingerprints: set[str]) -> DataFrame:
        if not fingerprints or fingerprints == self.paths.keys():
            return self.table if fingerprints else self.table.limit(0)
        reader = self.table.sparkSession.read.schema(self.table.schema)
        return reader.parquet(
            *(self.paths[fingerprint] for fingerprint in sorted(fingerprints))
        )
