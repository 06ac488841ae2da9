"""Text file scans.

Two inputs carry the same data: a folder of files on a file system, read with
Spark's text source, and a table of stored files ``(path, modified_at,
content)``.  Both give lines split the way a stream's line reader
splits them: at LF, with one CR before an LF dropped and a lone CR kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry import fs
from ferry.functions.text import lines_of, strip_one_cr, utf8_text


def is_visible_name(name: str) -> bool:
    """A scan reads a file unless it is hidden, a side file or half copied."""
    return not (name.startswith("_") or name.startswith(".") or name.endswith("_COPYING_"))


def visible_in_folder(path: Column | str, folder: str) -> Column:
    """True for a stored file directly in ``folder`` that a scan would read."""
    p = F.col(path) if isinstance(path, str) else path
    prefix = folder.rstrip("/") + "/"
    name = F.substring(p, len(prefix) + 1, 1 << 30)
    return (p.startswith(prefix) & ~name.contains("/") & ~name.startswith("_")
            & ~name.startswith(".") & ~name.endswith("_COPYING_"))


def stored_file_lines(files: DataFrame, folder: str | None = None) -> DataFrame:
    """``(path, line_no, line)`` for stored files, optionally only the visible
    files directly in ``folder``.  ``line_no`` is 1-based within a file."""
    if folder is not None:
        files = files.filter(visible_in_folder("path", folder))
    exploded = files.select("path", F.posexplode(lines_of(utf8_text("content"))).alias("pos", "line"))
    return exploded.select("path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def visible_files(spark: SparkSession, folder: str) -> list[str]:
    """Files directly in ``folder`` that a scan reads (subfolders are skipped)."""
    return sorted(f["path"] for f in fs.list_files(spark, folder, recursive=False) if is_visible_name(f["name"]))


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the visible files directly in ``folder`` as ``(path, line)``.

    Spark's text source splits at LF only (``lineSep``), so a lone CR stays in
    its line; one trailing CR is then dropped and invalid UTF-8 replaced.  The
    source doesn't tell whether a file's last line ended in LF, so a CR at the
    very end of a file is dropped as well.
    Large files are split across tasks by the file source.
    """
    paths = visible_files(spark, folder)
    if not paths:
        return spark.createDataFrame([], "path string, line string")
    df = spark.read.option("lineSep", "\n").text(paths)
    return df.select(F.input_file_name().alias("path"), strip_one_cr(F.make_valid_utf8(F.col("value"))).alias("line"))
