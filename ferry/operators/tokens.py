"""Tokenize, pair with one and keyed sum: the word-count steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.functions.text import split_keep_empty


def tokenize(df: DataFrame, text_col: str, sep: str, keep: list[str] | None = None,
             token_col: str = "token", pos_col: str | None = None) -> DataFrame:
    """One row per token of ``text_col`` split at every ``sep``.

    Empty tokens are kept and nothing is trimmed or case-folded; a null text
    gives no rows.  With ``pos_col`` the 1-based place of the token is kept.
    """
    keep = keep or []
    parts = split_keep_empty(text_col, sep)
    if pos_col:
        out = df.select(*keep, F.posexplode(parts).alias("_pos", token_col))
        return out.select(*keep, (F.col("_pos") + 1).cast("int").alias(pos_col), token_col)
    return df.select(*keep, F.explode(parts).alias(token_col))


def pair_with_one(df: DataFrame, token_col: str = "token") -> DataFrame:
    """``token`` becomes ``(token, 1)``."""
    return df.select(F.col(token_col).alias("token"), F.lit(1).cast("int").alias("n"))


def keyed_sum(df: DataFrame, keys: list[str], value: str = "n", out: str = "n") -> DataFrame:
    """Sum per key as BIGINT; Spark adds a map-side partial aggregate, so a hot
    key costs one row per task in the shuffle."""
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("bigint")).alias(out))


def token_counts(df: DataFrame, text_col: str, sep: str, keys: list[str] | None = None,
                 token_col: str = "token", count_col: str = "n") -> DataFrame:
    """Occurrences of each token (per ``keys``) over all texts."""
    keys = keys or []
    toks = tokenize(df, text_col, sep, keep=keys, token_col=token_col)
    return toks.groupBy(*keys, token_col).agg(F.count(F.lit(1)).alias(count_col))
