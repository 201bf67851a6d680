"""Table storage in plain folders that any Parquet or JSON reader can open.

A table is written to a staging folder and moved into place once complete, so an interrupted job
leaves the previous version intact, and a table can be overwritten by a query that reads from it.
Overwritten versions are never deleted: they are archived under ``.superseded``, where the owner's
retention policy applies.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimloom.operators.combine import merge_layers, overlay, union_all
from claimloom.scratch import new_scratch_path
from claimloom.sources.files import FileSystem

FINISHED_FILE = "_FINISHED"
SUPERSEDED_FOLDER = ".superseded"
MAX_PATCHES = 8
MAX_PATCHED_SHARE = 0.25


class TableStore:
    """Reads and writes the tables in one output folder. Each table supports one writer at a time.

    ``root`` defaults to a new folder under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_path(spark)).rstrip("/")
        self._files = FileSystem(spark, self.root)
        self._made: dict[str, str] = {}

    def folder(self, name: str) -> str:
        if not re.fullmatch(r"[^\W_][\w=]*", name):
            raise ValueError(f"not a table name: {name!r}")
        return f"{self.root}/{name}"

    def write(
        self,
        name: str,
        rows: DataFrame,
        *,
        note: dict | None = None,
        file_format: str = "parquet",
        partition_by: Sequence[str] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and read it back. Previously read DataFrames become invalid.

        ``note`` is a small JSON metadata object committed atomically with the rows.
        """
        table_dir = self._home(name)
        staging_dir = self._pending(name)
        self._set_aside(name, staging_dir)
        rows.write.save(
            staging_dir, file_format, mode="errorifexists", partitionBy=partition_by
        )
        manifest = {
            "schema": rows.schema.jsonValue(),
            "format": file_format,
            "patches": [],
            "key": [],
        }
        self._made[name] = uuid.uuid4().hex
        self._finish(
            name,
            staging_dir,
            {**manifest, "note": note or {}, "write": self._made[name]},
        )
        self._set_aside(name, table_dir)
        self._home(name)
        return self.read(name)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        *,
        note: dict | None = None,
    ) -> DataFrame:
        """Upsert ``rows`` into the table, matching on ``key`` with null-safe equality.

        Only ``rows`` are written, as a patch that is merged on ``read``. External readers see it after
        ``consolidate``. Once there are more than ``MAX_PATCHES``, they are compacted into a single patch,
        or into the base table if they exceed ``MAX_PATCHED_SHARE`` of the table's size.
        """
        if not self.has(name):
            return self.write(name, rows, note=note)
        manifest = self._add_patch(
            name, rows, {**self._record(name), "key": list(key), "note": note or {}}
        )
        if len(manifest["patches"]) > MAX_PATCHES:
            patch_bytes = sum(
                self._files.total_size(f"{self.folder(name)}/{patch}")
                for patch in manifest["patches"]
            )
            if patch_bytes > MAX_PATCHED_SHARE * self._files.total_size(
                self.folder(name)
            ):
                return self.consolidate(name)
            self._add_patch(
                name, overlay(self._layers(name)[1:], key), {**manifest, "patches": []}
            )
        return self.read(name)

    def consolidate(self, name: str) -> DataFrame:
        """Compact any patches into the base table so that external readers see the current rows."""
        if self._required_record(name)["patches"]:
            return self.write(name, self.read_merged(name), note=self.note(name))
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return overlay(self._layers(name), self._required_record(name)["key"])

    def read_merged(self, name: str) -> DataFrame:
        """Like ``read``, but scan the keys first to avoid shuffling unpatched rows."""
        return merge_layers(self._layers(name), self._required_record(name)["key"])

    def read_with_replaced(self, name: str) -> DataFrame:
        """Return all rows, including those superseded by patches. Requires no shuffle."""
        return union_all(self._layers(name))

    def read_last_written(self, name: str) -> DataFrame:
        """Return the table's latest layer, which includes every row changed by the last write."""
        return self._layers(name)[-1]

    def has(self, name: str) -> bool:
        return self._record(name) is not None

    def note(self, name: str) -> dict:
        """Return the note from the table's latest commit, or an empty dict if there is none."""
        manifest = self._record(name)
        return manifest["note"] if manifest else {}

    def drop(self, name: str) -> None:
        """Drop the table. Its files are deleted if this instance wrote them, and archived otherwise."""
        if name in self._made and self._made.pop(name) == (
            self._record(name) or {}
        ).get("write"):
            self._files.remove_folder(self.folder(name))
        for folder in (self._pending(name), self.folder(name)):
            self._set_aside(name, folder)

    def _pending(self, name: str) -> str:
        return f"{self.root}/.pending-{name}"

    def _home(self, name: str) -> str:
        """Return the table's folder, first publishing any completed staged write if the folder is missing.

        This also recovers from a job that stopped between archiving the old version and publishing the new.
        """
        staging_dir = self._pending(name)
        table_dir = self.folder(name)
        if not self._files.exists(table_dir) and self._files.exists(
            f"{staging_dir}/{FINISHED_FILE}"
        ):
            self._files.publish(staging_dir, table_dir)
        return table_dir

    def _set_aside(self, name: str, folder: str) -> None:
        if self._files.exists(folder):
            self._files.publish(
                folder, f"{self.root}/{SUPERSEDED_FOLDER}/{name}-{uuid.uuid4().hex}"
            )

    def _patches(self, name: str) -> list[str]:
        return self._files.children(self._home(name), "_patch-*")

    def _add_patch(self, name: str, rows: DataFrame, manifest: dict) -> dict:
        patch = f"_patch-{len(self._patches(name)):09d}/rows"
        rows.write.parquet(f"{self.folder(name)}/{patch}", mode="errorifexists")
        manifest = {**manifest, "patches": [*manifest["patches"], patch]}
        self._finish(name, f"{self.folder(name)}/{patch}", manifest)
        return manifest

    def _finish(self, name: str, folder: str, manifest: dict) -> None:
        """Commit the files in ``folder`` to table ``name`` by writing the manifest."""
        self._files.create_text(
            f"{folder}/{FINISHED_FILE}", json.dumps({"table": name, **manifest})
        )

    def _record(self, name: str) -> dict | None:
        table_dir = self._home(name)
        for folder in reversed(
            [table_dir, *(f"{table_dir}/{patch}/rows" for patch in self._patches(name))]
        ):
            if self._files.exists(f"{folder}/{FINISHED_FILE}"):
                return json.loads(self._files.read_text(f"{folder}/{FINISHED_FILE}"))
        # Only complete tables are published, so one without a manifest was written by an external tool.
        default_manifest = {
            "schema": None,
            "format": "parquet",
            "patches": [],
            "key": [],
            "note": {},
        }
        return default_manifest if self._files.exists(table_dir) else None

    def _required_record(self, name: str) -> dict:
        manifest = self._record(name)
        if manifest is None:
            raise FileNotFoundError(f"no finished table {name} in {self.root}")
        return manifest

    def _layers(self, name: str) -> list[DataFrame]:
        table_dir = self._home(name)
        manifest = self._required_record(name)
        schema = manifest["schema"] and StructType.fromJson(manifest["schema"])
        folders = [
            table_dir,
            *(f"{table_dir}/{patch}" for patch in manifest["patches"]),
        ]
        return [
            self.spark.read.load(folder, manifest["format"], schema)
            for folder in folders
        ]
