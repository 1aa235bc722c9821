"""Write-ahead log for groups of renames that must all complete, even after a job failure."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from gaugeflow import storage

_OPEN = ".open"


@dataclass(frozen=True)
class Journal:
    """A directory in which planned renames are logged before any of them is applied."""

    spark: SparkSession
    path: str

    def fresh_path(self) -> str:
        """Return a unique path in the journal directory for staged or obsolete files."""
        return f"{self.path}/{uuid.uuid4().hex}"

    def rename_all(self, moves: Iterable[tuple[str, str]]) -> None:
        """Log the (source, target) pairs, then apply the renames in order."""
        entry_path = self.fresh_path()
        storage.write_text(self.spark, entry_path, json.dumps(list(moves)))
        storage.publish(self.spark, entry_path, entry_path + _OPEN)
        self.finish()

    def finish(self) -> None:
        """Apply any logged renames that are still pending. Call this before planning new ones."""
        for name in storage.list_dir(self.spark, self.path):
            if not name.endswith(_OPEN):
                continue
            entry_path = f"{self.path}/{name}"
            for source, target in json.loads(storage.read_text(self.spark, entry_path)):
                if not storage.exists(self.spark, target):
                    storage.make_dir(self.spark, target.rpartition("/")[0])
                    storage.publish(self.spark, source, target)
            storage.publish(
                self.spark, entry_path, entry_path.removesuffix(_OPEN) + ".done"
            )
