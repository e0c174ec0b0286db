"""Reports of all towns against those of one town, column profiles of odd values, and the published dashboard."""

from __future__ import annotations

import pytest

from civicdata.plans import slips, tax, towns
from civicdata.plans.profile import profile_columns


def rows(df):
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


def test_a_towns_folder_holds_the_report_of_that_town(spark, odd, scratch_dir):
    towns.municipal_reports_job(spark, odd, scratch_dir)
    alone = {
        "current_declarations": tax.current_declarations_job, "iss_audit": tax.iss_audit_job,
        "iss_audit_exempt_reduced": tax.iss_audit_exempt_reduced_job, "municipal_slips": slips.municipal_slips_job,
        "slip_payment_reconciliation": slips.slip_payment_reconciliation_job, "paid_slips": tax.paid_slips_job,
        "municipal_extract/03000": tax.municipal_extract_job,
    }
    for name, job in alone.items():
        written = spark.read.parquet(f"{scratch_dir}/{name}/municipio=6291")
        assert rows(written) == rows(job(spark, odd, town="6291")), name
    tax.municipal_extract_job(spark, odd, town="6291", out=f"{scratch_dir}/alone")
    for record in ("00000", "03100", "03110", "03120", "03130", "03111", "03112"):
        written = spark.read.parquet(f"{scratch_dir}/municipal_extract/{record}/municipio=6291")
        assert rows(written) == rows(spark.read.parquet(f"{scratch_dir}/alone/{record}")), record


@pytest.mark.parametrize("values, kind", [
    (["0", "-7", "9223372036854775807", "NA", "", None], "inteiro"),
    (["1", "9223372036854775808"], "decimal"),
    (["1", "-2.50"], "decimal"),
    (["1", "0427"], "texto"),
    (["1", "1."], "texto"),
    (["1\n"], "texto"),
    (["1/2/2024", "2024-02-29", "2024-02-29 7:05", "31/12/2024 23:59:59"], "data"),
    (["30/02/2024"], "texto"),
    (["2024-02-29 24:00"], "texto"),
    (["1/2/2024 10:00:60"], "texto"),
    (["1", "1/2/2024"], "texto"),
    ([None, "", "NA"], None),
    ([], None),
])
def test_a_column_has_the_first_type_that_all_values_fit(spark, values, kind):
    table = spark.createDataFrame([(v,) for v in values * 2], "`a.b` string")
    given = {v for v in values if v not in (None, "", "NA")}
    missing = 2 * sum(v not in given for v in values)
    expected = ("a.b", 2 * len(values), missing, len(given), min(given, default=None), max(given, default=None), kind)
    assert [tuple(r) for r in profile_columns(table).collect()] == [expected]
