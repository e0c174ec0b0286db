"""Plan shape: filters reach the scan, no Python in the hot path, no Cartesian products, map-side top-1."""

from __future__ import annotations

import pytest

from civicdata import runtime
from civicdata.plans import cinema, elections, registry, slips, tax

PLANS = [
    ("current_declarations", tax.current_declarations_job),
    ("paid_slips", tax.paid_slips_job),
    ("taxes_by_band", tax.taxes_by_band_job),
    ("iss_audit_exempt_reduced", tax.iss_audit_exempt_reduced_job),
    ("slip_payment_reconciliation", slips.slip_payment_reconciliation_job),
    ("top_films_by_state", cinema.top_films_by_state_job),
    ("votes_by_candidate", elections.votes_by_candidate_job),
    ("registry_check_digit_validation", registry.registry_check_digit_validation_job),
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", PLANS)
def test_no_python_and_no_cartesian(spark, small, name, job):
    text = plan_text(job(spark, small))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_town_filter_reaches_the_scan(spark, small):
    text = plan_text(tax.current_declarations_job(spark, small, "6291"))
    assert "PushedFilters: [IsNotNull(Cod_TOM), EqualTo(Cod_TOM,6291)" in text


def test_scan_reads_only_needed_columns(spark, small):
    text = plan_text(tax.latest_declaration_ids_job(spark, small))
    assert "ReadSchema: struct<Pgdasd_ID_Declaracao:string,Cnpjmatriz:string,PA:string>" in text


def test_top1_is_limited_before_the_shuffle(spark, small):
    text = plan_text(tax.latest_establishment_filing_job(spark, small))
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize("job", [slips.slip_dates_decoded_job, slips.late_payments_job, slips.overdue_unpaid_slips_job,
                                 cinema.box_office_daily_by_state_job, cinema.late_reported_sessions_job,
                                 tax.declaration_refiling_history_job, elections.turnout_by_municipality_job])
def test_results_do_not_depend_on_the_session_time_zone(spark, odd, job):
    def rows():
        return sorted(map(str, job(spark, odd).collect()))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = rows()
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert rows() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_hot_declaration_is_spread_and_still_exact(spark):
    # Made-up tax rows: declaration HOT holds a third of all activity rows and has two local establishments.
    from pyspark.sql import functions as F

    n = 30000
    acts = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.format_string("D%05d", F.col("id") % 997))
        .alias("id_pgdas"), F.lit("00000001000100").alias("CNPJ"), F.lit("01").alias("tipo_ativ"),
        F.col("id").cast("double").alias("Vlrativ"), F.lit("202401").alias("PA"))
    ids = acts.select("id_pgdas").distinct()
    decl = ids.select(F.col("id_pgdas").alias("Pgdasd_ID_Declaracao"), F.lit(None).cast("timestamp_ntz")
                      .alias("Pgdasd_Dt_Transmissao"), F.concat(F.lit("R"), F.col("id_pgdas")).alias("Cnpjmatriz"),
                      F.lit("202401").alias("PA"), F.lit(1.0).alias("Rpa"), F.lit("O").alias("Operacao"),
                      F.lit("C").alias("Regime"), F.lit(None).cast("double").alias("RpaC"))
    estab = ids.select("id_pgdas", F.lit("00000001000100").alias("CNPJ"), F.lit("202401").alias("PA"),
                       F.lit("RJ").alias("Uf"), F.lit("6291").alias("Cod_TOM")).unionByName(
        spark.createDataFrame([("HOT", "00000001000200", "202401", "RJ", "6291")],
                              "id_pgdas string, CNPJ string, PA string, Uf string, Cod_TOM string"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "true",
                "spark.sql.adaptive.skewJoin.enabled": "true",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        out = tax.establishment_revenue(acts, decl, estab, "6291")
        assert out.count() == n + n // 3   # every row once, the hot declaration's rows twice
        # The hot declaration's rows are joined by several tasks, not one.
        for joined in (out, tax.slip_profiles(acts, decl, estab, "6291")):
            # Written as it is: an aggregate on the same key right behind the join would keep it from being split.
            stored = runtime.cut_lineage(joined.withColumn("task", F.spark_partition_id()), spark, "tests/hot")
            assert stored.filter(F.col("id_pgdas") == "HOT").select("task").distinct().count() > 1
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
