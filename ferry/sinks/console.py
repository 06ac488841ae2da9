"""Console sink: print rows for a person to inspect.

Rows are printed by the tasks that hold them (one line per row on the
executor's stdout), the way a stream's print operator prints on its workers,
so nothing is gathered on the driver.  ``preview`` shows the first rows of a
batch DataFrame on the driver.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ferry.sinks.batchlog import drain


def _print_partition(rows):
    for row in rows:  # each line in one write, so that lines of several tasks don't mix
        sys.stdout.write("\t".join("" if v is None else str(v) for v in row) + "\n")
    sys.stdout.flush()


def print_rows(df: DataFrame) -> None:
    """Print every row of a batch, tab-separated, from the executors."""
    df.foreachPartition(_print_partition)


def preview_writer(df: DataFrame, num_rows: int = 20) -> DataStreamWriter:
    """Show the first rows of each batch of a streaming DataFrame.

    Only those rows reach the driver.  The rest of the batch is still computed,
    since stateful steps before it save their state when all of it is done.
    """
    def show(batch: DataFrame, _batch_id: int) -> None:
        batch.persist()
        drain(batch)
        preview(batch, num_rows)
        batch.unpersist()

    return df.writeStream.foreachBatch(show)


def preview(df: DataFrame, num_rows: int = 20) -> None:
    df.show(num_rows, truncate=False)
