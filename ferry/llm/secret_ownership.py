"""Secrets in a corpus, told apart by who holds them.

Patterns alone can't say whether a key is real: documentation repeats the same example keys everywhere, while a live
credential sits with one owner.  So every candidate value is hashed, and the corpus is counted by value: in how many
repositories and with how many owners it occurs.  A value with many owners is a widely copied ``example``; one with few
is ``live``.  The same counts decide on bare strings, which no pattern marks as a secret: a random-looking one is
reported only if its owners are few.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.stored import stored
from ferry.sources.tables import read_table

# kind: pattern, group that holds the value, least characters of that group.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
KINDS = (*PATTERNS, "bare")
_BARE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
LEAST_ENTROPY = 3.5  # bits a character; words and repeated marks stay below
EXAMPLE_OWNERS = 5

_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value_hash", pa.int64())])


def looks_random(value: str) -> bool:
    """Lower-case letters, upper-case letters and digits, evenly mixed."""
    if not (re.search("[a-z]", value) and re.search("[A-Z]", value) and re.search("[0-9]", value)):
        return False
    n = len(value)
    return -sum(k / n * math.log2(k / n) for k in Counter(value).values()) >= LEAST_ENTROPY


def candidate_spans(text: str) -> list[dict]:
    """Every candidate as kind, start, end (code points, end exclusive) and value hash, by start, then kind.

    Matches of one kind don't overlap, and a match whose value is too short is dropped, not tried again further on.  A
    bare string counts only where no pattern matched.
    """
    found = [(m.start(), place, m.end(), m.group(group))
             for place, (pattern, group, least) in enumerate(PATTERNS.values())
             for m in pattern.finditer(text) if len(m.group(group)) >= least]
    bare = [m for m in _BARE.finditer(text) if looks_random(m.group())]
    if bare:
        taken = [(start, end) for start, _, end, _ in found]
        found += [(m.start(), len(PATTERNS), m.end(), m.group()) for m in bare
                  if not any(start < m.end() and m.start() < end for start, end in taken)]
    return [{"kind": KINDS[place], "start": start, "end": end, "value_hash": int.from_bytes(
        hashlib.blake2b(value.encode(), digest_size=8).digest(), "big", signed=True)}
        for start, place, end, value in sorted(found)]


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                 repository_col: str = "doc_id", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """(id, secrets), one row per row of ``docs``.

    ``secrets`` is an array of (kind, start, end, value_hash, repositories, owners, status) by start, then kind as in
    ``KINDS``; ``status`` is ``example`` from ``example_owners`` distinct owners on and else ``live``.  Pattern matches
    are always reported, bare strings only if live.  A null or empty text has no secrets; a null owner or repository
    counts as one of its own.  Other columns are not read.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [candidate_spans(text) if text else [] for text in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(spans, pa.list_(_SPAN))],
                                             names=["id", "owner", "repository", "spans"])

    rows = docs.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(owner_col).cast("string").alias("owner"),
        F.col(repository_col).cast("string").alias("repository"), F.col(text_col).cast("string").alias("text"))
    span = "kind string, start int, end int, value_hash bigint"
    found = rows.mapInArrow(scan, f"id bigint, owner string, repository string, spans array<struct<{span}>>")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "secret-candidates")

    candidates = found.select("row", "id", "owner", "repository", F.explode("spans").alias("span"))
    candidates = candidates.select("*", F.col("span.value_hash").alias("value_hash"))
    # Structs, since a null is counted as an owner or repository too.
    held = candidates.groupBy("value_hash").agg(F.count_distinct(F.struct("repository")).alias("repositories"),
                                                F.count_distinct(F.struct("owner")).alias("owners"))
    held = held.withColumn("status", F.when(F.col("owners") >= example_owners, "example").otherwise("live"))
    judged = candidates.join(held, "value_hash").select(
        "row", "id", F.struct("span.start", F.array_position(F.array(*map(F.lit, KINDS)), F.col("span.kind")).alias("place"),
                              "span.end", "span.kind", "value_hash", "repositories", "owners", "status").alias("s"))
    judged = judged.groupBy("row", "id").agg(F.array_sort(F.collect_list("s")).alias("s"))
    secrets = F.expr("""transform(filter(s, x -> x.kind <> 'bare' or x.status = 'live'), x -> struct(
        x.kind, x.start, x.end, x.value_hash, x.repositories, x.owners, x.status))""")
    named = ("array<struct<kind:string,start:int,end:int,value_hash:bigint,repositories:bigint,owners:bigint,"
             "status:string>>")
    none = found.where(F.size("spans") == 0).select("id", F.array().cast(named).alias("secrets"))
    return judged.select("id", secrets.cast(named).alias("secrets")).unionByName(none).withColumnRenamed("id", id_col)


def redact(text, secrets, live_only: bool = True):
    """``text`` with each secret replaced by ``[secret]``; columns in, a column out.

    Spans may overlap (a hexadecimal key in an assignment); a character goes if any of them covers it.  Widely copied
    examples stay unless ``live_only`` is off.
    """
    chosen = F.filter(secrets, lambda x: x["status"] == "live") if live_only else secrets
    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    kept = F.aggregate(
        chosen, first,
        lambda seen, x: F.when(x["end"] <= seen["at"], seen).otherwise(F.struct(
            x["end"].alias("at"),
            F.when(x["start"] < seen["at"], seen["out"]).otherwise(F.concat(
                seen["out"], F.substring(text, seen["at"] + 1, x["start"] - seen["at"]), F.lit("[secret]"))).alias("out"))))
    return F.when(F.size(chosen) > 0, F.concat(kept["out"], F.substring(text, kept["at"] + 1, F.length(text)))).otherwise(text)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of each document: how many matches of each pattern, and where."""
    found = find_secrets(read_table(spark, tables, "documents"))
    span = lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
    patterns = F.filter("secrets", lambda x: x["kind"] != "bare")
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    status = lambda name: F.size(F.filter("secrets", lambda x: x["status"] == name)).cast("bigint").alias(f"n_{name}")
    return found.select(
        "doc_id", *map(count, PATTERNS), F.sha2(F.concat_ws(",", F.transform(patterns, span)), 256).alias("base_sha256"),
        F.concat_ws(",", F.transform("secrets", span)).alias("spans"), status("live"), status("example"))
