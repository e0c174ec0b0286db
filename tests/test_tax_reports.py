"""Tax and slip reports against their reference SQL, on the small tables and on the odd-row tables."""

from __future__ import annotations

import pytest

from civicdata.plans import follow_up, integrity, profile, reference_sql, slips, tax, towns
from tests.oracle import assert_same_rows

JOBS = {
    "latest_declaration_ids": tax.latest_declaration_ids_job,
    "latest_establishment_filing": tax.latest_establishment_filing_job,
    "current_declarations": tax.current_declarations_job,
    "slip_profiles": tax.slip_profiles_job,
    "establishment_revenue": tax.establishment_revenue_job,
    "taxes_by_band": tax.taxes_by_band_job,
    "paid_slips": tax.paid_slips_job,
    "municipal_assessments": tax.municipal_assessments_job,
    "activity_revenue": tax.activity_revenue_job,
    "municipal_extract": tax.municipal_extract_job,
    "iss_audit": tax.iss_audit_job,
    "iss_audit_exempt_reduced": tax.iss_audit_exempt_reduced_job,
    "iss_rate_outliers": tax.iss_rate_outliers_job,
    "iss_due_to_municipality": tax.iss_due_to_municipality_job,
    "municipal_iss_by_period": tax.municipal_iss_by_period_job,
    "declaration_refiling_history": tax.declaration_refiling_history_job,
    "declaration_gaps": tax.declaration_gaps_job,
    "establishment_town_moves": tax.establishment_town_moves_job,
    "declared_vs_registered_municipality": tax.declared_vs_registered_municipality_job,
    "municipal_trailing_revenue": tax.municipal_trailing_revenue_job,
    "establishment_town_stays": tax.establishment_town_stays_job,
    "tax_lake_integrity": integrity.tax_lake_integrity_job,
    "municipal_collection_gap": follow_up.collection_gap_job,
    "refiling_tax_changes": follow_up.refiling_changes_job,
    "establishment_filing_status": follow_up.filing_status_job,
    "landed_column_profile": profile.landed_columns_job,
    "municipal_reports": towns.municipal_reports_job,
    "municipal_payment_split": slips.payment_split_job,
    "municipal_slip_details": slips.municipal_slip_details_job,
    "municipal_slips": slips.municipal_slips_job,
    "slip_payment_reconciliation": slips.slip_payment_reconciliation_job,
    "slip_payment_summary": slips.slip_payment_summary_job,
    "slip_dates_decoded": slips.slip_dates_decoded_job,
    "overdue_unpaid_slips": slips.overdue_unpaid_slips_job,
    "late_payments": slips.late_payments_job,
    "orphan_payments": slips.orphan_payments_job,
    "slip_balance_check": slips.slip_balance_check_job,
    "payment_delay_profile": slips.payment_delay_profile_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    assert_same_rows(JOBS[name](spark, root), reference_sql(name), root)


def test_named_reports_bind_parameters(spark, small):
    from civicdata.plans.reports import REPORTS, report

    tables = {t: spark.read.parquet(f"{small}/{t}.parquet") for _, needed in REPORTS.values() for t in needed}
    direct = tax.iss_audit(tables["pgdas_faixa"], tables["pgdas_estabelecimento"], "45", "6291")
    named = report("iss_audit", tables, status="45", town="6291")
    assert sorted(map(tuple, named.collect())) == sorted(map(tuple, direct.collect()))
    with pytest.raises(TypeError):
        report("iss_audit", tables, municipio="6291")


def test_extract_writes_one_whole_dataset_per_record_type(spark, small, scratch_dir):
    tax.municipal_trailing_revenue_job(spark, small, out=f"{scratch_dir}/extract")
    for record in ("03110", "03120", "03130", "03111", "03112"):
        rows = spark.read.parquet(f"{scratch_dir}/extract/{record}")
        assert {r[0] for r in rows.select("registro").distinct().collect()} == {record}
    assert spark.read.parquet(f"{scratch_dir}/extract/02000").columns == ["id_pgdas", "PA", "rbt12"]


def test_returning_to_a_former_town_starts_a_new_stay(spark):
    filings = [("1", "202201", "a1", "10"), ("1", "202202", "a2", "10"), ("1", "202202", "a1", "77"), ("1", "202205", "a3", "20"),
               ("1", "202206", "a4", "10"), ("1", "202206", "a4", "10"), ("2", "202201", "b1", "10")]
    found = tax.establishment_town_stays(spark.createDataFrame(filings, "CNPJ string, PA string, id_pgdas string, Cod_TOM string"))
    assert sorted(map(tuple, found.collect())) == [
        ("1", "202201", "202202", "10", 2), ("1", "202205", "202205", "20", 1), ("1", "202206", "202206", "10", 1),
        ("2", "202201", "202201", "10", 1)]


def test_orphans_are_set_aside(spark, scratch_dir):
    slips_known = spark.createDataFrame([(1,), (2,)], "NumDas long")
    payments = spark.range(60_000).selectExpr("CASE WHEN id % 3 = 0 THEN 1 WHEN id = 1 THEN 9 WHEN id = 2 THEN NULL ELSE 2 END AS numero_das",
                                              "repeat(uuid(), 3) AS note")
    payments.write.parquet(f"{scratch_dir}/payments")
    link = integrity.Link("das_pagamento", ("numero_das",), "das_guia", ("NumDas",))
    tables = {"das_pagamento": spark.read.parquet(f"{scratch_dir}/payments"), "das_guia": slips_known}
    found = integrity.check_links(spark, tables, f"{scratch_dir}/orphans", (link, link)).collect()
    assert [tuple(r) for r in found] == [("das_pagamento", "das_guia", 60_000, 2)] * 2
    lost = spark.read.parquet(f"{scratch_dir}/orphans/das_pagamento/das_guia")
    assert {r[0] for r in lost.select("numero_das").collect()} == {9, None}
