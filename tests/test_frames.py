"""Frame operators: top-1 choices do not depend on input order or partitioning; payment sums; wider floats."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicdata.operators import frames


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 5),
                          st.one_of(st.none(), st.sampled_from(["x", "y", "z"]))), min_size=1, max_size=40),
       st.integers(1, 7))
def test_top1_independent_of_order_and_partitions(spark, rows, parts):
    schema = "k string, v int, t string"
    base = spark.createDataFrame(rows, schema)
    shuffled = list(rows)
    random.Random(parts).shuffle(shuffled)
    other = spark.createDataFrame(shuffled, schema).repartition(parts)
    for op in (lambda d: frames.latest_per_key(d, ["k"], "v", ["t"]), lambda d: frames.first_per_key(d, ["k"])):
        assert _rows(op(base)) == _rows(op(other))


def test_latest_in_scope_keeps_filter_above_ranking(spark):
    df = spark.createDataFrame([("e1", "1", "town"), ("e1", "2", "elsewhere"), ("e2", "1", "town")],
                               "CNPJ string, id string, town string")
    got = frames.latest_in_scope(df, ["CNPJ"], "id", F.col("town") == "town")
    assert _rows(got) == [("e2", "1", "town")]


def test_payment_summary_counts_dated_payments(spark):
    df = spark.createDataFrame([(1, "20240102", 10), (1, None, 5), (2, "00000000", None)],
                               "k long, d string, v long")
    from civicdata.functions.columns import compact_date
    got = frames.payment_summary(df, "k", compact_date("d"), F.col("v"))
    rows = {r["k"]: r for r in got.collect()}
    assert rows[1]["QNT_PAG"] == 1 and rows[1]["valor_total_pago"] == 15
    assert rows[2]["QNT_PAG"] == 0 and rows[2]["valor_total_pago"] is None and rows[2]["DT_PRIMEIRO_PAG"] is None


def test_widen_floats(spark):
    df = spark.createDataFrame([(0.1,)], "f float")
    out = frames.widen_floats(df)
    assert dict(out.dtypes)["f"] == "double"
    assert out.first()[0] == float(df.first()[0])
