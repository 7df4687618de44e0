import unicodedata

import pytest
from pyspark.sql import functions as F

from riskloom.functions import parse, text
from riskloom.functions.geo import haversine_km


def py_key(s):
    if s is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c)).upper().strip()


NAMES = ["Bogotá", "Río Negro", "BUCARAMANGA", None, " Peñas ", "Peñas\t", "ﬁnca", "한국어", "㎞", "ǅemal",
         "São  Paulo ", "", "　x ", "Ångström"]


def test_normalize_key_matches_nfkd(spark):
    df = spark.createDataFrame([(s,) for s in NAMES], "raw string")
    got = {r.raw: r.key for r in df.select("raw", text.normalize_key("raw").alias("key")).collect()}
    for s in NAMES:
        assert got[s] == py_key(s), s


def test_strip_accents_every_bmp_character(spark):
    # Upper-casing tables differ between Unicode versions, so the decomposition
    # is checked on its own over the whole plane.
    chars = [chr(c) for c in range(0x80, 0x10000) if not 0xD800 <= c <= 0xDFFF]
    rows = [("a" + "".join(chars[i:i + 200]) + "z",) for i in range(0, len(chars), 200)]
    df = spark.createDataFrame(rows, "raw string")
    for r in df.select("raw", text.strip_accents(F.col("raw")).alias("key")).collect():
        want = "".join(c for c in unicodedata.normalize("NFKD", r.raw) if not unicodedata.combining(c))
        assert r.key == want


def test_normalize_key_is_idempotent(spark):
    df = spark.createDataFrame([(s,) for s in NAMES], "raw string")
    once = df.select(text.normalize_key("raw").alias("k"))
    twice = once.select(text.normalize_key("k").alias("k2"), "k")
    assert all(r.k == r.k2 for r in twice.collect())


def test_normalize_type_keeps_accents_and_collapses_space(spark):
    df = spark.createDataFrame([(" Creciente \t Subita\n",), ("INUNDACIÓN",), (None,)], "t string")
    got = [r[0] for r in df.select(text.normalize_type("t")).collect()]
    assert got == ["CRECIENTE SUBITA", "INUNDACIÓN", None]


@pytest.mark.parametrize("raw,expected", [
    (" 22.5 ", 22.5), ("1e3", 1000.0), ("-3", -3.0), ("3,5", None), ("ND", None), ("", None), (None, None),
    ("1d", None), ("NaN", None), (".5", 0.5),
])
def test_parse_number(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "s string").select(parse.parse_number("s")).first()[0]
    assert got == expected


def test_parse_timestamp_forms(spark):
    rows = [("2021-01-15T10:00:00.000",), ("2021-01-15 10:00:00",), ("15/01/2021 10:00",), ("0000-00-00T00:00:00.000",),
            ("2021-02-30 10:00:00",), ("2021-01-15",), ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse.parse_timestamp("s")).collect()]
    assert [g is not None for g in got] == [True, True, False, False, False, False, False, False]


def test_parse_date_forms(spark):
    rows = [("2021-01-15T00:00:00.000",), ("2021-01-15",), ("15/01/2021",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse.parse_date("s")).collect()]
    assert [str(g) if g else None for g in got] == ["2021-01-15", "2021-01-15", None, None]


def test_haversine(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 0.0), (7.1254, -73.1198, 4.7110, -74.0817)],
                               "lat1 double, lon1 double, lat2 double, lon2 double")
    d = [r[0] for r in df.select(haversine_km(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2"))).collect()]
    assert d[0] == 0.0
    assert abs(d[1] - 288.777) < 0.01
