import pytest
from pyspark.sql import functions as F

from ferry.functions.text import int_or_zero, lines_of, strip_one_cr, utf8_text
from ferry.operators.tokens import pair_with_one, token_counts, tokenize
from ferry.sources.files import read_text_folder, stored_file_lines, visible_in_folder


def test_lines_split_at_lf_and_drop_one_cr(spark):
    df = spark.createDataFrame([("f", b"a:b\r\n\nc\rd\n"), ("g", b""), ("h", b"x\r\r\ny"), ("i", b"\n"), ("j", b"x\r")],
                               "path string, content binary")
    got = sorted(tuple(r) for r in stored_file_lines(df).collect())
    assert got == [("f", 1, "a:b"), ("f", 2, ""), ("f", 3, "c\rd"), ("h", 1, "x\r"), ("h", 2, "y"), ("i", 1, ""),
                   ("j", 1, "x\r")]


def test_invalid_utf8_becomes_replacement_character(spark):
    bad = [b"ok", b"gu\xff\xfeest", b"a\xe2\x82", b"\xc3\xa9", None]
    df = spark.createDataFrame([(b,) for b in bad], "v binary")
    got = [r[0] for r in df.select(utf8_text("v")).collect()]
    assert got == [None if b is None else b.decode("utf-8", "replace") for b in bad]


@pytest.mark.parametrize("line,tokens", [
    ("a::b:", ["a", "", "b", ""]),
    ("", [""]),
    ("a,b", ["a,b"]),
    (None, []),
])
def test_colon_tokens_keep_empty(spark, line, tokens):
    df = spark.createDataFrame([(line,)], "line string")
    assert [r.token for r in tokenize(df, "line", ":").collect()] == tokens


def test_token_counts_and_pairs(spark):
    df = spark.createDataFrame([("a:b",), ("a:",), ("",)], "line string")
    counts = {r.token: r.n for r in token_counts(df, "line", ":").collect()}
    assert counts == {"a": 2, "b": 1, "": 2}
    pairs = pair_with_one(tokenize(df, "line", ":")).collect()
    assert all(p.n == 1 for p in pairs) and len(pairs) == 5


@pytest.mark.parametrize("text,value", [
    ("10", 10), ("+7", 7), ("-7", -7), ("", 0), ("abc", 0), ("1.5", 0), ("2147483648", 0),
    (None, 0), (" 7", 0), ("7\n", 0), ("-2147483648", -2147483648), ("٣", 0),
])
def test_int_or_zero(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(int_or_zero("t")).first()[0] == value


def test_visible_names(spark):
    names = ["words/a.txt", "words/_h", "words/.h", "words/b._COPYING_", "words/sub/n.txt", "roster/x.csv"]
    df = spark.createDataFrame([(n,) for n in names], "path string")
    assert [r.path for r in df.filter(visible_in_folder("path", "words")).collect()] == ["words/a.txt"]


def test_folder_scan_skips_hidden_and_subfolders(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"x:y\r\nz")
    for hidden in ["_h", ".h", "b._COPYING_"]:
        (tmp_path / hidden).write_bytes(b"hidden")
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "n.txt").write_bytes(b"nested")
    lines = read_text_folder(spark, str(tmp_path))
    assert sorted(r.line for r in lines.collect()) == ["x:y", "z"]


def test_strip_one_cr_only_at_end(spark):
    df = spark.createDataFrame([("a\r",), ("a\r\r",), ("\ra",)], "s string")
    assert [r[0] for r in df.select(strip_one_cr("s")).collect()] == ["a", "a\r", "\ra"]


def test_lines_of_empty_text_has_no_lines(spark):
    df = spark.createDataFrame([("",), ("a\n",)], "s string")
    assert [r[0] for r in df.select(F.size(lines_of("s"))).collect()] == [0, 1]
