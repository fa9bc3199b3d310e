"""Checkpoints for small values, such as a cursor or stream time, that persist across batches."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from rillwork.storage import Folder


class CheckpointStore:
    """Stores one JSON file per batch, so a retried batch starts from the same value as before."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def save(self, value: Any, batch_id: int) -> None:
        if not self._folder.has(str(batch_id)):
            self._folder.write_text(str(batch_id), json.dumps(value))

    def next_batch_id(self) -> int:
        return max(self._folder.numbers(), default=-1) + 1

    def before(self, batch_id: int | None) -> Any:
        """Return the latest value saved before `batch_id` (by any batch if None), or None."""
        if batch_id is not None and self._folder.has(str(batch_id - 1)):
            return self._load(batch_id - 1)
        earlier_ids = [
            saved_id
            for saved_id in self._folder.numbers()
            if batch_id is None or saved_id < batch_id
        ]
        return self._load(earlier_ids[-1]) if earlier_ids else None

    def _load(self, batch_id: int) -> Any:
        return json.loads(self._folder.read_text(str(batch_id)))
