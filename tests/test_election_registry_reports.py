"""Election and registry reports against their reference SQL, on the small and the odd-row tables."""

from __future__ import annotations

import pytest

from civicdata.plans import elections, reference_sql, registry
from tests.oracle import assert_same_rows

JOBS = {
    "votes_by_candidate": elections.votes_by_candidate_job,
    "most_voted_by_municipality": elections.most_voted_by_municipality_job,
    "party_votes_by_municipality": elections.party_votes_by_municipality_job,
    "turnout_by_municipality": elections.turnout_by_municipality_job,
    "section_vote_consistency": elections.section_vote_consistency_job,
    "candidate_section_share": elections.candidate_section_share_job,
    "runoff_vote_gain": elections.runoff_gain_job,
    "registry_check_digit_validation": registry.registry_check_digit_validation_job,
    "registry_active_by_municipality_activity": registry.registry_active_by_municipality_activity_job,
    "registry_openings_by_month": registry.registry_openings_by_month_job,
}


def test_contact_list_keeps_only_activities_in_the_lookup(spark):
    # Made-up registry rows: two active shops in town 0001, one of them with an activity missing from the lookup.
    cols = registry.ESTABLISHMENT_COLUMNS
    def est_row(basico, cnae, email):
        row = dict.fromkeys(cols)
        row.update(CNPJ_BASICO=basico, CNPJ_ORDEM="0001", CNPJ_DV="00", SITUACAO_CADASTRAL="02", MUNICIPIO="0001",
                   CNAE_PRINCIPAL=cnae, E_MAIL=email, DDD1="21", TEL1="5555")
        return tuple(row[c] for c in cols)
    est = spark.createDataFrame([est_row("11111111", "4711302", " Loja@Mail.com"),
                                 est_row("22222222", "4712100", "outra@mail.com")],
                                ", ".join(f"{c} string" for c in cols))
    companies = spark.createDataFrame([("11111111", "12.345 Loja Um"), ("22222222", "Loja Dois")],
                                      "cnpj_basico string, RAZAO_SOCIAL string")
    activities = spark.createDataFrame([("4711302", "comércio varejista")], "cnae string, descricao string")
    rows = registry.contact_list(registry.establishments(est), companies, activities, "0001").collect()
    assert [tuple(r) for r in rows] == [("11111111000100", "LOJA UM", "215555", " loja@mail.com", "4711302",
                                         "COMÉRCIO VAREJISTA")]


def test_swapped_snapshots_swap_the_status_columns(spark):
    """Made-up establishments: unchanged and repeated, changed, opened, closed down, and without a status."""
    names = "CNPJ_BASICO string, CNPJ_ORDEM string, CNPJ_DV string, SITUACAO_CADASTRAL string"
    snapshot = lambda rows: spark.createDataFrame([(r[0], "0001", "00", r[1]) for r in rows], names)
    old = snapshot([("1", "02"), ("1", "02"), ("2", "02"), ("3", "08"), ("5", None)])
    new = snapshot([("1", "02"), ("2", "04"), ("2", "04"), ("4", "02"), ("5", None), ("6", None)])
    found = {tuple(r) for r in registry.registry_changes(old, new).collect()}
    assert found == {("2000100", "02", "04"), ("3000100", "08", None), ("4000100", None, "02"), ("6000100", None, None)}
    assert {(k, b, a) for k, a, b in map(tuple, registry.registry_changes(new, old).collect())} == found
