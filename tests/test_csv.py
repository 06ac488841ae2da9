import pytest
from pyspark.sql import functions as F

from ferry.functions.csv import csv_fields, field_value, strip_line_break, two_int_fields


@pytest.mark.parametrize("value,expected", [
    ("1,2", (1, 2, False)),
    (" 1 , 2 ", (1, 2, False)),
    ('"9","10"', (9, 10, False)),
    ("3,", (3, None, False)),
    (",4", (None, 4, False)),
    ("", (None, None, False)),
    ("1000,3\n", (1000, 3, False)),
    ("+5,-6", (5, -6, False)),
    ("4", (None, None, True)),
    ("x,5", (None, None, True)),
    ("6,7,8", (None, None, True)),
    ("1;2", (None, None, True)),
    ("12,abc", (None, None, True)),
    ("99999999999999999999,1", (None, None, True)),
    ('"1,2",3', (None, None, True)),
    ('"1,2', (None, None, True)),
])
def test_two_int_fields(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    a, b, bad = two_int_fields(strip_line_break("v"), "bigint")
    assert tuple(df.select(a, b, bad).first()) == expected


def test_csv_fields_with_quotes(spark):
    df = spark.createDataFrame([('34,"arbe1, jr"',), (' 5 , name ',), ('7,"say ""hi"""',), ('1,2,3',), ('"open,1',)],
                               "v string")
    out = [r[0] for r in df.select(csv_fields("v")).collect()]
    assert out[:4] == [["34", '"arbe1, jr"'], [" 5 ", " name "], ["7", '"say ""hi"""'], ["1", "2", "3"]]
    assert out[4] is None
    vals = df.select(field_value(csv_fields("v")[1]).alias("x")).collect()
    assert [r.x for r in vals][:3] == ["arbe1, jr", "name", 'say "hi"']


def test_a_quoted_field_of_any_length(spark):
    name = 'a, ""b"" ' * 12_000
    df = spark.createDataFrame([(f'1,"{name}"',), (",",), (f'1,"{name}',)], "v string")
    found = df.select(csv_fields("v").alias("f")).select("f", field_value(F.get("f", F.lit(1))).alias("name")).collect()
    assert found[0].name == name.replace('""', '"')
    assert found[1].f == ["", ""] and found[2].f is None
