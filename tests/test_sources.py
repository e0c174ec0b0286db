"""Sources and sinks through real files: header drift, Latin-1, ragged lines, ZIP archives, lake folders."""

from __future__ import annotations

import io
import os
import zipfile

import pytest


from civicdata.plans import slips
from civicdata.sources import  lake, sinks


def _write(path, text, encoding="utf-8"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)


def _zip(path, members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(buf.getvalue())


def test_period_discovery_ignores_other_files(spark, scratch_dir):
    root = f"{scratch_dir}/lake"
    df = spark.createDataFrame([("1",)], "x string")
    for pa in ("202201", "202202"):
        df.write.parquet(f"{root}/{pa}/df_03000")
    _write(f"{root}/202203/listagem.txt", "nada")
    os.makedirs(f"{root}/tmp")
    got = sorted(r[0] for r in lake.discover_periods(spark, root).collect())
    assert got == ["202201", "202202"]


def test_route_files_reports_unknown(spark):
    manifest = spark.createDataFrame([("/x/df_03110/a.parquet",), ("/x/df_03111/b.parquet",), ("/x/other/c",)],
                                     "path string")
    got = {r["path"]: r["record_type"] for r in lake.route_files(manifest, lake.RECORD_TYPES).collect()}
    assert got == {"/x/df_03110/a.parquet": "03110", "/x/df_03111/b.parquet": "03111", "/x/other/c": None}


def test_consolidation_widens_floats_and_skips_absent_types(spark, scratch_dir):
    raw = f"{scratch_dir}/raw"
    spark.createDataFrame([("03110", "202201", 0.5), ("03110", "202202", 1.5)], "registro string, PA string, a float") \
        .write.parquet(f"{raw}/df_03110")
    counts, skipped = lake.consolidate(spark, raw, f"{scratch_dir}/out")
    assert sorted(tuple(r) for r in counts.collect()) == [("03110", "202201", 1), ("03110", "202202", 1)]
    assert "03120" in skipped and "03110" not in skipped
    out = spark.read.parquet(f"{scratch_dir}/out/03110")
    assert dict(out.dtypes)["a"] == "double"


def test_consolidation_takes_floats_and_doubles_and_counts_its_own_periods(spark, scratch_dir):
    for period, kind in (("202201", "float"), ("202202", "double"), ("202203", "float")):
        spark.createDataFrame([(period, 0.5)], f"PA string, a {kind}").write.parquet(
            f"{scratch_dir}/raw/{period}/df_03110")
    counts, _ = lake.consolidate(spark, f"{scratch_dir}/raw", f"{scratch_dir}/out")
    assert sorted(r["PA"] for r in counts.collect()) == ["202201", "202202", "202203"]
    spark.createDataFrame([("202204", 2.5)], "PA string, a float").write.parquet(f"{scratch_dir}/later/df_03110")
    counts, _ = lake.consolidate(spark, f"{scratch_dir}/later", f"{scratch_dir}/out")
    assert [tuple(r) for r in counts.collect()] == [("03110", "202204", 1)]
    stored = spark.read.parquet(f"{scratch_dir}/out/03110")
    assert sorted(r["a"] for r in stored.collect()) == [0.5, 0.5, 0.5, 2.5]


def test_period_promotion_replaces_only_present_periods(spark, scratch_dir):
    target = f"{scratch_dir}/ready"
    old = spark.createDataFrame([(1, "202201", "x", "t", 1.0)], "NumDas long, PA string, cod_munic string, "
                                                                  "cod_tributo string, Valor double")
    sinks.write_periods(old, target)
    new = spark.createDataFrame([(2, "202202", "y", "t", 2.0), (2, "202202", "y", "t", 2.0)], old.schema)
    new.write.parquet(f"{scratch_dir}/waiting/a")
    slips.promote_periods(spark, f"{scratch_dir}/waiting", target)
    again = slips.promote_periods(spark, f"{scratch_dir}/waiting", target)
    got = sorted(tuple(r) for r in again.select("NumDas", "PA").collect())
    assert got == [(1, "202201"), (2, "202202")]


def test_table_sinks(spark, scratch_dir):
    df = spark.createDataFrame([("1", "2024-01-02")], "id string, dia string")
    sinks.append_table(df, "sink_case", f"{scratch_dir}/t")
    sinks.append_table(df, "sink_case")
    assert spark.table("sink_case").count() == 2
    sinks.replace_table(df, "sink_case_typed", f"{scratch_dir}/typed", types={"id": "bigint", "dia": "date"})
    assert dict(spark.table("sink_case_typed").dtypes) == {"id": "bigint", "dia": "date"}
    view = sinks.publish_view(spark, "sink_case_view", df.filter("id = '1'"))
    assert view.count() == 1 and spark.table("sink_case_view").count() == 1
