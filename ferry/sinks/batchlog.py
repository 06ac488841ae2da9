"""Exactly-once output for ``foreachBatch`` sinks.

Each micro-batch is written to a fresh folder, and a small commit marker
naming that folder is written last (atomically, by rename).  A batch whose
marker exists is skipped on replay, so a restart after a write but before
Spark saved its progress adds nothing twice; readers see only folders named
by markers, so a half-written batch is never visible.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from ferry import fs


def drain(df: DataFrame) -> None:
    """Run a batch to the end without output.

    A replayed batch that was already committed is skipped, but stateful
    steps upstream of ``foreachBatch`` commit their state only when every
    partition of the batch is processed; the ``noop`` sink does that inside
    the JVM.
    """
    df.write.format("noop").mode("overwrite").save()


class BatchLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _marker(self, batch_id: int) -> str:
        return f"{self.root}/_commits/{int(batch_id):020d}"

    def committed(self, batch_id: int) -> bool:
        return fs.exists(self.spark, self._marker(batch_id))

    def new_folder(self, batch_id: int, part: str = "data") -> str:
        return f"{self.root}/{part}/batch={int(batch_id):020d}-{uuid.uuid4().hex[:8]}"

    def commit(self, batch_id: int, entries: dict) -> None:
        fs.write_text(self.spark, self._marker(batch_id), json.dumps(entries, sort_keys=True))

    def entries(self) -> list[dict]:
        """Commit entries in batch order (one small file per batch)."""
        files = sorted(fs.list_files(self.spark, f"{self.root}/_commits"), key=lambda f: f["name"])
        out = []
        for f in files:
            if not f["name"].isdigit():
                continue
            text = fs.read_text(self.spark, f["path"])
            if text:
                e = json.loads(text)
                e["batch_id"] = int(f["name"])
                out.append(e)
        return out

    def last(self) -> dict | None:
        """The newest batch's entry; earlier markers are listed but not read."""
        names = [f["name"] for f in fs.list_files(self.spark, f"{self.root}/_commits") if f["name"].isdigit()]
        if not names:
            return None
        newest = max(names)
        return json.loads(fs.read_text(self.spark, f"{self.root}/_commits/{newest}")) | {"batch_id": int(newest)}

    def write(self, df: DataFrame, batch_id: int, fmt: str = "parquet") -> bool:
        """Write one batch and commit it; False when it was already committed."""
        if self.committed(batch_id):
            drain(df)
            return False
        folder = self.new_folder(batch_id)
        df.write.format(fmt).save(folder)
        self.commit(batch_id, {"data": folder})
        return True

    def read(self, schema: str, key: str = "data", fmt: str = "parquet") -> DataFrame:
        folders = [e[key] for e in self.entries() if key in e]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).format(fmt).load(folders)
