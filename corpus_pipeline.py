"""From a table of documents to training sequences, in five stages.

Each stage takes the documents that the one before it kept and gives the same columns (``doc_id, text, lang, source,
n_chars``); the last gives the place of every piece in the training sequences.

A null text counts as empty.  Rows with one ``doc_id`` and one text are one document.  If their texts differ, they are
different documents: one keeps the id, and the others get ids above the largest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.language_mixture import identify_languages, learn_languages
from ferry.llm.near_duplicates import near_duplicates
from ferry.llm.repeated_text import remove_repeated_text
from ferry.llm.secret_ownership import find_secrets, redact
from ferry.llm.sequence_packing import WORD_TOKENIZER, pack_documents
from ferry.llm.stored import stored
from ferry.operators.ordinal import global_ordinals
from ferry.sources.tables import read_table


def _documents(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each document and an id of its own for each row."""
    several = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 or doc_id is null").select(F.col("doc_id").alias("_id"))
    several = stored(several, "repeated-ids")
    if several.isEmpty():
        return docs
    shared = F.col("doc_id").eqNullSafe(F.col("_id"))
    text = F.sha2(F.coalesce("text", F.lit("")), 256)
    again = docs.join(several, shared, "left_semi").withColumn("_text", text).dropDuplicates(["doc_id", "_text"])
    again = stored(again, "documents-of-repeated-ids")
    first = again.where("doc_id is not null").groupBy("doc_id").agg(F.min("_text").alias("_text"))
    last = docs.agg(F.coalesce(F.max("doc_id"), F.lit(0))).first()[0]
    others = global_ordinals(again.join(first, ["doc_id", "_text"], "left_anti"), ["doc_id", "_text"], out="_nth")
    others = others.withColumn("doc_id", F.col("_nth") + last + 1)
    found = docs.join(several, shared, "left_anti")
    for rows in (again.join(first, ["doc_id", "_text"], "left_semi"), others):
        found = found.unionByName(rows.select(docs.columns))
    return stored(found, "documents")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the ids in ``dropped``, which is far smaller and is stored, so that its size is known."""
    return docs.join(stored(dropped.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti")


def _with_text(docs: DataFrame, text) -> DataFrame:
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language is found: those without a letter."""
    docs = _documents(docs)
    languages, trigrams = learn_languages(docs)
    if not languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, languages, trigrams)
    return _without(docs, found.where(F.size("languages") == 0))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near-duplicates and copies."""
    docs = _documents(docs)
    found = near_duplicates(docs)
    return _without(docs, found.where(F.col("doc_id") != F.col("class_id")))


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 bytes and more that an earlier document holds already; the documents stay."""
    docs = _documents(docs)
    found = remove_repeated_text(docs, whole_characters=True).where(F.size("removed") > 0)
    shorter = stored(found.select("doc_id", F.col("kept").cast("string").alias("_kept")), "shorter")
    joined = docs.join(shorter, "doc_id", "left")
    return _with_text(joined, F.coalesce("_kept", "text")).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets that few owners hold; widely copied example keys stay."""
    docs = _documents(docs)
    found = find_secrets(docs).where(F.exists("secrets", lambda x: x["status"] == "live"))
    found = stored(found.withColumnRenamed("secrets", "_secrets"), "secrets")
    joined = docs.join(found, "doc_id", "left")
    masked = F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(redact(F.col("text"), F.col("_secrets")))
    return _with_text(joined, masked).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(_documents(docs), os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), with_ids=False)


STAGES = [
    ("language", keep_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_text", cut_repeated_text),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder, each stored before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
