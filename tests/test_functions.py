"""Value-level rules: dates, times of day, ids, lists, age bands, name pieces."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from docmart.functions.bands import age_band, child_age_band
from docmart.functions.dates import date_from_prefix, parse_time_of_day, parse_timestamp
from docmart.functions.ids import count_elements, id_pieces, join_id_list, normalize_id
from docmart.functions.text import full_name, split_name_part


def _one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("2023-05-02", dt.datetime(2023, 5, 2)),
    ("2023-05-02T10:00:00.000Z", dt.datetime(2023, 5, 2, 10)),
    ("2023-05-02T22:00:00-03:00", dt.datetime(2023, 5, 3, 1)),
    ("2023-05-02T22:00:00+0130", dt.datetime(2023, 5, 2, 20, 30)),
    ("2023-05-02T10:00:00", dt.datetime(2023, 5, 2, 10)),
    ("2023-05-02T10:00:00.457", dt.datetime(2023, 5, 2, 10, 0, 0, 457000)),
    ("20230502", dt.datetime(2023, 5, 2)),
    ("2023", None), ("2023-5-2", None), ("2023-02-30", None), ("20230230", None), ("10:30", None),
    ("NaT", None), ("NaN", None), ("", None), ("31/12/2022", None), ("sin fecha", None), ("0000-00-00", None),
    ("2023-01-01T24:00:00", None), (None, None),
])
def test_parse_timestamp(spark, text, expected):
    assert _one(spark, text, parse_timestamp) == expected


def test_parse_timestamp_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Argentina/Buenos_Aires")
        assert _one(spark, "2023-05-02T22:00:00-03:00", parse_timestamp) == dt.datetime(2023, 5, 3, 1)
        assert _one(spark, "2023-05-02", parse_timestamp) == dt.datetime(2023, 5, 2)
        assert _one(spark, "2023-05-02T10:00:00Z", parse_timestamp) == dt.datetime(2023, 5, 2, 10)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("text,expected", [
    ("09:05:07", "09:05:07"), (" 9:5 ", "09:05:00"), ("23:59:59", "23:59:59"), ("0:0", "00:00:00"),
    ("24:00", None), ("10:30 hs", None), ("", None), ("12:60", None), ("12:00:60", None), ("1:2:3:4", None),
    ("\t07:15\n", "07:15:00"), (None, None),
])
def test_parse_time_of_day(spark, text, expected):
    assert _one(spark, text, parse_time_of_day) == expected


@pytest.mark.parametrize("text,expected", [
    ("2023-05-02T22:00:00-03:00", dt.date(2023, 5, 2)), ("2023-05-02", dt.date(2023, 5, 2)), ("", None),
    ("20230502", None), ("2023-02-30", None), (None, None),
])
def test_date_from_prefix(spark, text, expected):
    assert _one(spark, text, date_from_prefix) == expected


@pytest.mark.parametrize("text,expected", [
    ('{"$oid": "5de9e050210000000000007d"}', "5de9e050210000000000007d"),
    ('{"$oid":"abc"}', "abc"), ("5de9e050210000000000007d", "5de9e050210000000000007d"),
    ('{"other": "x"}', '{"other": "x"}'), (None, None),
])
def test_normalize_id(spark, text, expected):
    assert _one(spark, text, normalize_id) == expected


def test_id_lists(spark):
    df = spark.createDataFrame([(["a", "b"],), ([],), (None,), (["a", None, "c"],)], "v array<string>")
    got = df.select(join_id_list("v").alias("j"), count_elements("v").alias("n")).collect()
    assert [(r.j, r.n) for r in got] == [("a,b", "2"), ("", "0"), ("", "0"), ("a,c", "3")]
    pieces = spark.createDataFrame([("a,,b",), ("",), (None,), (" a,b ",)], "v string") \
        .select(id_pieces("v").alias("p")).collect()
    assert [r.p for r in pieces] == [["a", "b"], [], [], [" a", "b "]]


# Age text and its two bands, first match wins.
AGES = [
    ("0", "Menor de 18", "Menor de 6"), ("6", "Menor de 18", "Menor de 6"), ("007", "Menor de 18", "De 7 a 12"),
    ("12", "Menor de 18", "De 7 a 12"), ("13", "Menor de 18", "De 13 a 18"), ("17", "Menor de 18", "De 13 a 18"),
    ("18", "De 18 a 25", "De 13 a 18"), ("19", "De 18 a 25", "De 19 a 25"), ("25", "De 18 a 25", "De 19 a 25"),
    ("26", "De 26 a 50", "De 26 a 50"), ("50", "De 26 a 50", "De 26 a 50"), ("51", "Mayores a 51", "Mayores a 51"),
    ("30 años y 2 meses", "Menor de 18", "Menor de 6"), ("8 meses", "Menor de 18", "Menor de 6"),
    ("8 MESES", "Sin completar", "Sin completar"), ("-1", "Sin completar", "Sin completar"),
    (" 12", "Sin completar", "Sin completar"), ("12\n", "Sin completar", "Sin completar"),
    ("", "Sin completar", "Sin completar"), (None, "Sin completar", "Sin completar"),
    ("99999999999", "Sin completar", "Sin completar"), ("2147483647", "Mayores a 51", "Mayores a 51"),
    ("2147483648", "Sin completar", "Sin completar"), ("45.5", "Sin completar", "Sin completar"),
    ("١٢", "Sin completar", "Sin completar"), ("veinte", "Sin completar", "Sin completar"),
]


@pytest.mark.parametrize("edad,adult,child", AGES)
def test_age_bands(spark, edad, adult, child):
    assert _one(spark, edad, age_band) == adult
    assert _one(spark, edad, child_age_band) == child


@pytest.mark.parametrize("name,expected", [
    ("Juzgado 1 - Norte - Sala 2", "Norte"), ("Juzgado", ""), (None, None), ("A -  Sur", "Sur"),
    ("A - \tSur\t - B", "\tSur\t"), ("A-B", "B"),
])
def test_split_name_part(spark, name, expected):
    assert _one(spark, name, split_name_part) == expected


def test_full_name_keeps_space(spark):
    df = spark.createDataFrame([("Ana", "Paz"), ("Luis", None), (None, None)], "a string, b string")
    assert [r.n for r in df.select(full_name("a", "b").alias("n")).collect()] == ["Ana Paz", "Luis ", " "]
