"""Scalar column functions: edge cases, and ASCII folding against Python's unicodedata."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicdata.functions import columns as C
from civicdata.functions.unicode_fold import fold_python, folding_tables


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("value,want", [("2022", None), (None, None)])
def test_compose_key_nulls(spark, value, want):
    df = spark.createDataFrame([(value, None)], "a string, b string")
    assert df.select(C.compose_key("a", "b")).first()[0] is want


@pytest.mark.parametrize("value,want", [("03018", "3018"), ("000", ""), (None, None), ("100", "100")])
def test_strip_zeros(spark, value, want):
    assert one(spark, C.strip_zeros, value) == want


@pytest.mark.parametrize("value,want", [
    ("João D'Ávila 2º", "JoaoDAvila2o"), ("José D''Ávila 2º", "JoseDAvila2o"), ("ßø", ""), ("½", "12"),
    (None, ""), ("  Ana Maria ", "AnaMaria"), ("ǄEMAL", "DZEMAL"), ("Ｚé", "Ze"), ("™x", "TMx"),
])
def test_ascii_key(spark, value, want):
    assert one(spark, C.ascii_key, value) == want


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=0x1FFFF,
                                               exclude_categories=("Cs",)), max_size=12), min_size=1, max_size=40))
def test_ascii_key_matches_unicodedata(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(C.ascii_key("v")).collect()]
    assert got == [fold_python(t) for t in texts]


def test_character_class_joins_neighbours():
    assert C.character_class("cab-x]") == r"[\-\]a-cx]"
    assert C.character_class("ab") == "[a-b]"


def test_every_character_with_several_letters_is_expanded(spark):
    multi = folding_tables()[2]
    df = spark.createDataFrame([(i, f"a{ch}b") for i, (ch, _) in enumerate(multi)], "i int, v string")
    got = [r[0] for r in df.select(C.ascii_key("v"), "i").orderBy("i").collect()]
    assert got == [f"a{folded}b" for _, folded in multi]


def test_clean_legal_name(spark):
    assert one(spark, C.clean_legal_name, "12.345.678 Loja 9") == "LOJA 9"


@pytest.mark.parametrize("value,want", [("R$ 1.234,56", decimal.Decimal("1234.56")), (None, None),
                                        ("R$ 0,10", decimal.Decimal("0.10"))])
def test_parse_money(spark, value, want):
    assert one(spark, C.parse_money, value) == want


def test_parse_money_rejects_text(spark):
    with pytest.raises(Exception):
        one(spark, C.parse_money, "abc")


@pytest.mark.parametrize("value,want", [("123456789", decimal.Decimal("1234567.89")), (None, None),
                                        ("12.5", None), ("-5", decimal.Decimal("-0.05"))])
def test_from_cents(spark, value, want):
    assert one(spark, C.from_cents, value) == want


@pytest.mark.parametrize("value,want", [("3.7", 3), ("-3.7", -3), ("1e3", 1000), ("x", 0), (None, 0),
                                        ("12.0", 12), ("", 0), ("NA", 0)])
def test_int_or_zero(spark, value, want):
    assert one(spark, C.int_or_zero, value) == want


@pytest.mark.parametrize("value,want", [("12", 12), ("-1", -1), ("#NULO#", None), ("", None), ("3.7", None),
                                        (None, None), ("+4", 4)])
def test_integer_or_null(spark, value, want):
    assert one(spark, C.integer_or_null, value) == want


def test_nullable_int_strict_and_fraction(spark):
    assert one(spark, lambda c: C.nullable_int(c, strict=False), "x") is None
    assert one(spark, lambda c: C.nullable_int(c, strict=False), "3.0") == 3
    with pytest.raises(Exception):
        one(spark, lambda c: C.nullable_int(c, strict=True), "x")
    with pytest.raises(Exception):
        one(spark, lambda c: C.nullable_int(c, strict=False), "3.7")


@pytest.mark.parametrize("value,want", [
    ("01/02/2024", dt.datetime(2024, 2, 1)), ("01/02/2024 10:00", dt.datetime(2024, 2, 1, 10)),
    ("1/2/2024 9:05:07", dt.datetime(2024, 2, 1, 9, 5, 7)), ("2024-02-01", dt.datetime(2024, 2, 1)),
    ("31/02/2024", None), ("2024/02/01", None), ("", None), (None, None), ("01/02/2024 25:00", None),
])
def test_dayfirst_timestamp(spark, value, want):
    assert one(spark, C.dayfirst_timestamp, value) == want


@pytest.mark.parametrize("value,with_time,want", [
    ("1/2/2024", False, dt.date(2024, 2, 1)), ("31/02/2024", False, None),
    ("02/10/2022 17:00:00", True, dt.date(2022, 10, 2)), ("02/10/2022", True, None),
    ("02/10/2022 17:00:00", False, None),
])
def test_parse_date(spark, value, with_time, want):
    assert one(spark, lambda c: C.parse_date(c, with_time), value) == want


@pytest.mark.parametrize("value,want", [("7:05:09", "07:05:09"), ("25:00:00", None), ("12:60:00", None)])
def test_parse_time(spark, value, want):
    assert one(spark, C.parse_time, value) == want


@pytest.mark.parametrize("value,want", [("00000000", None), ("0", None), ("20240229", dt.date(2024, 2, 29)),
                                        ("20230229", None), ("", None), (None, None)])
def test_compact_date(spark, value, want):
    assert one(spark, C.compact_date, value) == want


@pytest.mark.parametrize("value,want", [(1700000000999999999, "2023-11-14 22:13:20"), (0, None), (-5, None),
                                        (None, None)])
def test_from_nanos(spark, value, want):
    assert one(spark, C.from_nanos, value, "long") == want


@pytest.mark.parametrize("value,want", [(1700000000999999999, dt.date(2023, 11, 14)), (86399999999999, dt.date(1970, 1, 1)),
                                        (-1, dt.date(1969, 12, 31))])
def test_nanos_to_date(spark, value, want):
    assert one(spark, C.nanos_to_date, value, "long") == want


def cnpj_dv_python(first12: str) -> str:
    def dv(digits, weights):
        r = sum(int(d) * w for d, w in zip(digits, weights)) % 11
        return 0 if r < 2 else 11 - r
    d1 = dv(first12, (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2))
    d2 = dv(first12 + str(d1), (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2))
    return f"{d1}{d2}"


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="0123456789", min_size=12, max_size=12), min_size=1, max_size=30))
def test_cnpj_check_digits(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "v string")
    got = [r[0] for r in df.select(C.cnpj_check_digits("v")).collect()]
    assert got == [cnpj_dv_python(i) for i in ids]


def test_cnpj_check_digits_needs_digits(spark):
    assert one(spark, C.cnpj_check_digits, "1234567A0001") is None
