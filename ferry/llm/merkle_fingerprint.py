"""Document fingerprints: a Merkle tree over paragraphs and sections.

The leaves are paragraphs: lines, with long ones cut after sentences and at ``PARAGRAPH_CHARS``.  A paragraph whose hash
ends in one of two hexadecimal digits closes a section, so sections follow the content, and an inserted paragraph
changes one of them and not all that follow.  Section hashes cover their paragraphs' hashes and the root covers the
sections', so equal roots mean equal texts, and where roots differ, differing sections and then paragraphs locate the
edit.  Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.llm.stored import stored
from ferry.operators.ordinal import global_ordinals
from ferry.sources.tables import read_table

PARAGRAPH_CHARS = 64
_NEIGHBOURS = 256  # ids in a block whose documents are ordered together


def paragraph_hashes(text: Column, longest: int = PARAGRAPH_CHARS) -> Column:
    """The hash of each paragraph, in order; every character belongs to one."""
    cut = F.lit(rf"(?s)[^.!?\n]{{1,{longest}}}+[.!?\n]*+|[.!?\n]++")
    return F.transform(F.regexp_extract_all(text, cut, F.lit(0)), lambda x: F.xxhash64(x))


def section_hashes(paragraphs: Column) -> Column:
    """The hash of each section over its paragraphs' hashes."""
    joined = F.concat_ws(",", F.transform(paragraphs, lambda x: F.lower(F.hex(x))))
    return F.transform(F.split(joined, "(?<=[01]),"), lambda x: F.md5(x))


def root_hash(sections: Column) -> Column:
    return F.sha2(F.concat_ws(",", sections), 256)


def likeness(paragraphs: Column, others: Column) -> Column:
    """Share of two trees' distinct paragraphs that both have: 1 for equal sets, 0 for disjoint ones."""
    both = F.size(F.array_intersect(paragraphs, others))
    either = F.size(F.array_distinct(paragraphs)) + F.size(F.array_distinct(others))
    return F.when(either == 0, F.lit(1.0)).otherwise(2.0 * both / either)


def changed_paragraphs(paragraphs: Column, others: Column) -> Column:
    """Places (from 0) of the paragraphs that the other tree doesn't have."""
    places = F.transform(paragraphs, lambda x, i: F.when(~F.array_contains(others, x), i))
    return F.array_compact(places)


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, root, sections, paragraphs), one row per row of ``docs``: each whole text's tree.

    A null text counts as empty and has a root without paragraphs.  Other columns are not read.
    """
    trees = docs.select(F.col(id_col), paragraph_hashes(F.coalesce(F.col(text_col), F.lit(""))).alias("paragraphs"))
    trees = trees.withColumn("sections", section_hashes(F.col("paragraphs")))
    return trees.select(id_col, root_hash(F.col("sections")).alias("root"), "sections", "paragraphs")


def with_next_document(docs: DataFrame, values: list[str], id_col: str = "doc_id") -> DataFrame:
    """``docs`` with a struct ``next`` of the ``values`` of the document before it by id; the first has the last one's.

    Documents are ordered in blocks of neighbouring ids, so no task orders more than a block; each block also gets the
    last document of the block before it.  Rows without an id have no place in the order and are left out.
    """
    block = F.floor(F.col(id_col) / _NEIGHBOURS)
    ids = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("last"), block.alias("block"))
    blocks = global_ordinals(ids.groupBy("block").agg(F.max("last").alias("last")), ["block"])
    blocks = stored(blocks, "blocks")
    n = blocks.count()
    after = blocks.select(((F.col("ordinal") + n - 1) % max(n, 1)).alias("ordinal"), F.col("block").alias("also"))
    guests = stored(blocks.join(after, "ordinal").select(F.col("last").alias("_last"), "also"), "block-neighbours")
    placed = docs.join(guests, docs[id_col] == guests["_last"], "left").withColumn("_own", block)
    placed = placed.withColumn("_at", F.explode(F.when(F.col("also").isNull(), F.array(F.struct(
        F.col("_own").alias("block"), F.lit(1).alias("own")))).otherwise(F.array(
            F.struct(F.col("_own").alias("block"), F.lit(1).alias("own")),
            F.struct(F.col("also").alias("block"), F.lit(0).alias("own"))))))
    order = Window.partitionBy("_at.block").orderBy("_at.own", id_col)
    placed = placed.withColumn("next", F.lag(F.struct(*values)).over(order))
    return placed.where("_at.own = 1 and _at.block is not null").drop("_last", "also", "_own", "_at")


def edited_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """How a document's fingerprint moves when its second half is replaced by the start of the next document."""
    docs = read_table(spark, tables, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("paragraphs", paragraph_hashes(F.col("text")))
    pairs = with_next_document(docs, ["text", "paragraphs"])
    half = F.floor(F.length("text") / 2).cast("int")
    pairs = pairs.select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), "paragraphs",
        F.col("next.paragraphs").alias("next_paragraphs"),
        F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                 F.substring("next.text", F.lit(1), half)).alias("edited"))
    pairs = pairs.withColumn("edited_paragraphs", paragraph_hashes(F.col("edited")))
    return pairs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        root_hash(section_hashes(F.col("paragraphs"))).alias("fingerprint"),
        root_hash(section_hashes(F.col("edited_paragraphs"))).alias("edited_fingerprint"),
        likeness(F.col("paragraphs"), F.col("edited_paragraphs")).alias("near_edited"),
        likeness(F.col("paragraphs"), F.col("next_paragraphs")).alias("near_next"))
