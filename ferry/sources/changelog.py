"""Change events carried as JSON text, from any topic or file, turned into
``(seq, op, id, ip, size, ts)`` rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.operators.changelog import CHANGE_SCHEMA


def changes_from_json(text: Column) -> Column:
    """Struct of a change event from JSON text ``{"seq":..,"op":..,"id":..,
    "ip":..,"size":..,"ts":..}``; null for text that is not such an object."""
    return F.from_json(text, CHANGE_SCHEMA, {"mode": "PERMISSIVE"})


def _readable() -> Column:
    return F.col("e.seq").isNotNull() & F.col("e.op").isNotNull() & F.col("e.id").isNotNull()


def change_events(df: DataFrame, text_col: str = "value") -> DataFrame:
    """Change events parsed from a JSON column (batch or stream).  Texts that
    do not parse, or lack seq, op or id, are in ``unreadable_events``."""
    parsed = df.select(changes_from_json(F.col(text_col).cast("string")).alias("e"))
    return parsed.filter(_readable()).select("e.*")


def unreadable_events(df: DataFrame, text_col: str = "value") -> DataFrame:
    """The rows of ``df`` that give no change event, to be reported beside them."""
    parsed = df.select("*", changes_from_json(F.col(text_col).cast("string")).alias("e"))
    return parsed.filter(~F.coalesce(_readable(), F.lit(False))).drop("e")
