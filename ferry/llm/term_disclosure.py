"""Personal data and the words that give it away.

Patterns find e-mail addresses, ip addresses, card numbers and phone numbers.  Masking those is not enough when a word
in the same text identifies the same person, so the corpus is asked how much each word tells.  There are
IC(value) = -log2 p(value) bits to know about a protected value, and a word gives PMI(word; value) of them; what stays
unknown is -log2 p(value | word).  A word discloses the value when PMI reaches ``DISCLOSING_SHARE`` of IC and at most
``UNKNOWN_BITS`` stay.  It is then marked wherever it stands in the texts that hold the value.

The first test is the stricter one in a small corpus: a word counts as standing in one more text, which holds the value as
often as any other.  The second doesn't depend on the corpus' size: p(value | word) is the lower end of its confidence
interval, so a few texts prove less than many.  One text alone proves nothing there, but standing close to the value counts
as a second one.  All is counted in distinct texts, so copies add nothing.

Everything is DataFrame operations.  Positions come from the lengths of the matches and of the gaps between them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.llm.stored import stored
from ferry.sources.tables import read_table

# Possessive loops give the same matches as plain ones here and never backtrack.  An address starts where its run of
# characters does, or where the last match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
DISCLOSING_SHARE = 0.8
UNKNOWN_BITS = 1.0
CLOSE_CHARS = 96  # between a word and a value
_DEVIATIONS = 1.28  # of a one-sided interval with 90% confidence
_SPANS = "array<struct<place:bigint,start:bigint,end:bigint,kind:string>>"
_WORD = r"[\p{L}][\p{L}\p{N}]{2,}+"


def _matches(text: Column, pattern: str) -> tuple[Column, Column]:
    """All matches of a pattern, and the text before, between and after them."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)


def _located(kind: str) -> Column:
    """A kind's matches with their number, and the length of the gap before each."""
    located = F.transform(f"{kind}_matches", lambda x, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("nth"), x.alias("value"), F.get(f"{kind}_gaps", i).alias("gap")))
    return F.coalesce(located, F.array().cast("array<struct<kind:string,nth:int,value:string,gap:int>>"))


def luhn(digits: Column) -> Column:
    """Whether a string of digits ends in its Luhn check digit."""
    place = F.sequence(F.lit(1), F.length(digits))
    value = lambda i: F.substring(digits, F.length(digits) + 1 - i, F.lit(1)).cast("int")
    return F.aggregate(place, F.lit(0), lambda total, i: total + F.when(i % 2 == 1, value(i)).otherwise(
        value(i) * 2 - F.when(value(i) > 4, 9).otherwise(0))) % 10 == 0


def is_personal(kind: Column, match: Column) -> Column:
    """Whether a pattern's match passes the checks of its kind."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    return (F.when(kind == "ip", F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255))
            .when(kind == "card", F.when(F.length(digits).between(13, 19), luhn(digits)).otherwise(False))
            .when(kind == "phone", F.length(digits).between(9, 15)).otherwise(True))


def personal_spans(rows: DataFrame) -> DataFrame:
    """(row, kind, start, end, value) of personal data in ``rows`` of (row, text), once for equal rows."""
    parts = []
    for kind, pattern in PATTERNS.items():
        # Few texts hold a match, and a test for one is cheaper than taking the text apart.
        has = F.col("text").rlike(pattern)
        matches, gaps = _matches(F.col("text"), pattern)
        parts += [F.when(has, matches).alias(f"{kind}_matches"), F.when(has, F.transform(gaps, F.length)).alias(f"{kind}_gaps")]
    found = rows.select("row", *parts).select("row", F.explode(F.concat(*map(_located, PATTERNS))).alias("m"))
    found = found.select("row", "m.*").distinct()
    so_far = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    found = found.withColumn("end", F.sum(F.col("gap") + F.length("value")).over(so_far))
    found = found.where(is_personal(F.col("kind"), F.col("value")))
    return found.select("row", "kind", (F.col("end") - F.length("value")).alias("start"), "end", "value")


def _words(text: Column) -> Column:
    """The distinct words of a text in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), F.lower))


def _close_words(text: Column) -> Column:
    """The distinct words in what stands close to a pattern's match."""
    def beside(pattern: str) -> Column:
        gaps = F.split(text, pattern, -1)
        ends = lambda gap, i: F.concat(
            F.when(i > 0, F.left(gap, F.lit(CLOSE_CHARS))).otherwise(""), F.lit(" "),
            F.when(i < F.size(gaps) - 1, F.right(gap, F.lit(CLOSE_CHARS))).otherwise(""))
        return F.when(text.rlike(pattern), F.array_join(F.transform(gaps, ends), " "))

    return _words(F.concat_ws(" ", *map(beside, PATTERNS.values())))


def share_at_least(k: Column, n: Column) -> Column:
    """Lower end of the confidence interval (Wilson's) of a share seen as ``k`` of ``n``."""
    z = _DEVIATIONS ** 2
    return (k + z / 2 - _DEVIATIONS * F.sqrt(k * (n - k) / n + z / 4)) / (n + z)


def texts_with_each_word(rows: DataFrame) -> DataFrame:
    """(word_hash, n): in about how many distinct texts each word stands.

    Texts are counted by the bits that their hashes set in two small maps, which copies set again; where a map is full, by
    rows.  So a task passes on three numbers for each of its words, and no text leaves it."""
    bit = lambda skipped: F.expr(f"shiftleft(1L, cast(pmod(shiftright(text_hash, {skipped}), 64) AS int))")
    words = rows.select(F.xxhash64("text").alias("text_hash"), F.explode(_words(F.col("text"))).alias("word"))
    words = words.select(F.xxhash64("word").alias("word_hash"), bit(0).alias("a"), bit(8).alias("b"))
    counted = words.groupBy("word_hash").agg(F.bit_or("a").alias("a"), F.bit_or("b").alias("b"), F.count(F.lit(1)).alias("rows"))
    unset = 64 - F.greatest(F.bit_count("a"), F.bit_count("b"))
    return counted.select("word_hash", F.when(unset > 0, F.least("rows", F.round(-64 * F.log(unset / 64)))).otherwise(
        F.col("rows")).alias("n"))


def disclosing_words(texts: DataFrame, rows: DataFrame, share: float = DISCLOSING_SHARE) -> DataFrame:
    """(row, terms): the words of a text that give away a value in it.

    ``texts`` are the distinct texts that hold values, as (row, text, held): ``held`` has, for each set of texts that hold
    the same values, its hash and size.  How common a word is gets counted over ``rows``.
    """
    word = F.explode(F.concat(F.transform("words", lambda w: F.struct(w.alias("word"), F.lit(0).alias("close"))),
                              F.transform("near", lambda w: F.struct(w.alias("word"), F.lit(1).alias("close")))))
    each = texts.select("row", "text", F.explode("held").alias("held")).select("row", "held.*", "text")
    # One text proves nothing by itself, so of its words only those close to the value are candidates.
    near = _close_words(F.col("text"))
    each = each.select("set", "size", F.when(F.col("size") > 1, _words(F.col("text"))).otherwise(near).alias("words"), near.alias("near"))
    found = each.select("set", "size", word.alias("w")).groupBy("set", "size", "w.word").agg(
        F.count_if(F.col("w.close") == 0).alias("together"), F.max("w.close").alias("close"))
    found = found.where(F.col("together") + F.col("close") > 1).withColumn("word_hash", F.xxhash64("word"))
    known = found.join(texts_with_each_word(rows), "word_hash")
    k = F.col("together") + F.col("close")
    n = F.greatest("n", "together") + F.col("close")
    total = rows.agg(F.approx_count_distinct(F.xxhash64("text"), 0.01)).first()[0]
    base = F.least(F.col("size") / F.lit(float(max(total, 1))), F.lit(1.0))
    pmi = F.log2((F.col("together") + base) / (F.greatest("n", "together") + 1) / base)
    known = known.where((pmi >= -share * F.log2(base)) & (base < 1) & (-F.log2(share_at_least(k, n)) <= UNKNOWN_BITS))
    terms = known.groupBy("set").agg(F.collect_set("word").alias("terms"))
    sets = texts.select("row", F.explode("held.set").alias("set"))
    return sets.join(terms, "set").groupBy("row").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))


def places_of(text: Column, terms: Column) -> Column:
    """(start, end) of every word of a text that is one of ``terms``."""
    words, gaps = _matches(text, _WORD)
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    def step(seen: Column, x: Column) -> Column:
        start = seen["at"] + F.length(x["gap"])
        end = start + F.length(x["word"])
        own = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(F.array_contains(terms, F.lower(x["word"])), F.concat(seen["out"], own))
                        .otherwise(seen["out"]).alias("out"))
    pairs = F.filter(F.arrays_zip(words.alias("word"), gaps.alias("gap")), lambda x: x["word"].isNotNull())
    return F.aggregate(pairs, F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("out")), step)["out"]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       share: float = DISCLOSING_SHARE) -> DataFrame:
    """(id, spans), one row per row of ``docs``: an array of (place, start, end, kind) by kind as in ``PATTERNS``,
    then start; words that disclose a protected value come last, as kind ``term``.

    A null or empty text has no spans.  Repeated rows give repeated results; other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), text.alias("text"), F.unhex(F.md5(text)).alias("row"))
    personal = stored(personal_spans(rows), "personal-spans")

    # Values that the same texts hold are judged as one, so a long list of addresses is no more work than one address.
    values = personal.select("row", "value").distinct()
    sets = values.groupBy("value").agg(F.bit_xor(F.xxhash64("row")).alias("set"), F.count(F.lit(1)).alias("size"))
    held = values.join(sets, "value").groupBy("row").agg(F.collect_set(F.struct("set", "size")).alias("held"))
    matching = rows.where(reduce(Column.__or__, [F.col("text").rlike(pattern) for pattern in PATTERNS.values()]))
    texts = stored(matching.select("row", "text").dropDuplicates(["row"]).join(held, "row"), "texts-with-values")
    terms = texts.select("row", "text").join(stored(disclosing_words(texts, rows, share), "terms"), "row")
    terms = terms.select("row", places_of(F.col("text"), F.col("terms")).alias("terms"))

    kinds = F.array(*map(F.lit, PATTERNS))
    spans = personal.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        F.array_position(kinds, F.col("kind")).alias("place"), "start", "end", "kind"))).alias("spans"))
    # What stands within a protected value is masked with it.
    outside = F.filter("terms", lambda t: ~F.exists("spans", lambda v: (v["start"] < t["end"]) & (t["start"] < v["end"])))
    marked = F.transform(outside, lambda t: F.struct(
        F.lit(len(PATTERNS) + 1).cast("bigint").alias("place"), t["start"].alias("start"), t["end"].alias("end"), F.lit("term").alias("kind")))
    spans = spans.join(terms, "row", "left").select("row", F.concat("spans", F.coalesce(marked, F.array().cast(_SPANS))).alias("spans"))
    return rows.select("row", id_col).join(spans, "row", "left").select(
        id_col, F.coalesce("spans", F.array().cast(_SPANS)).alias("spans"))


def sanitise(text: Column, spans: Column) -> Column:
    """``text`` with personal data generalised to its kind (``[email]``) and disclosing words removed."""
    ordered = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"], x["end"], x["kind"])))
    done = F.aggregate(
        ordered, F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out")),
        lambda seen, x: F.when(x["start"] < seen["at"], F.struct(F.greatest(seen["at"], x["end"]).alias("at"),
                                                                 seen["out"].alias("out"))).otherwise(F.struct(
            x["end"].alias("at"), F.concat(
                seen["out"], F.substring(text, (seen["at"] + 1).cast("int"), (x["start"] - seen["at"]).cast("int")),
                F.when(x["kind"] == "term", "").otherwise(F.concat(F.lit("["), x["kind"], F.lit("]")))).alias("out"))))
    return F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in each document: how many matches of each kind, and where."""
    found = find_personal_data(read_table(spark, tables, "documents"))
    span = lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
    patterns = F.filter("spans", lambda x: x["kind"] != "term")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(F.concat_ws(",", F.transform(patterns, span)), 256)
                        .alias("base_sha256"), F.concat_ws(",", F.transform("spans", span)).alias("spans"))
