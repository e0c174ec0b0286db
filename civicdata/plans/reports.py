"""Named, parameterised reports over a set of tables.

The tax reports exist for more than one copy of the lake (the same reports
run on a full and on a municipal dataset), so a report is looked up by name
and run on whichever tables are passed, with its parameters bound as values,
never pasted into query text.

    report("paid_slips", tables, town="6291")
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from inspect import signature

from pyspark.sql import DataFrame

from civicdata.plans import slips, tax

# Report name -> (function, the tables it takes in order).
REPORTS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "current_declarations": (tax.current_declarations, ("pgdas_declaracao", "pgdas_estabelecimento")),
    "slip_profiles": (tax.slip_profiles, ("pgdas_perfil_das", "pgdas_declaracao", "pgdas_estabelecimento")),
    "establishment_revenue": (tax.establishment_revenue,
                              ("pgdas_atividade", "pgdas_declaracao", "pgdas_estabelecimento")),
    "taxes_by_band": (tax.taxes_by_band, ("pgdas_faixa", "pgdas_declaracao", "pgdas_estabelecimento")),
    "paid_slips": (tax.paid_slips, ("das_pagamento", "pgdas_perfil_das", "pgdas_declaracao",
                                    "pgdas_estabelecimento")),
    "municipal_assessments": (tax.municipal_assessments, ("pgdas_declaracao", "pgdas_estabelecimento")),
    "activity_revenue": (tax.activity_revenue, ("pgdas_atividade", "pgdas_declaracao", "pgdas_estabelecimento")),
    "iss_audit": (tax.iss_audit, ("pgdas_faixa", "pgdas_estabelecimento")),
    "iss_audit_exempt_reduced": (tax.iss_audit_exempt_reduced,
                                 ("pgdas_faixa", "pgdas_estabelecimento", "pgdas_beneficio")),
    "municipal_iss_by_period": (tax.municipal_iss_by_period,
                                ("pgdas_faixa", "pgdas_estabelecimento", "pgdas_declaracao")),
    "iss_due_to_municipality": (tax.iss_due_to_municipality, ("pgdas_faixa", "pgdas_declaracao")),
    "municipal_slip_details": (slips.municipal_slip_details, ("das_detalhe",)),
    "municipal_slips": (slips.municipal_slips, ("das_guia", "das_detalhe")),
    "slip_payment_reconciliation": (slips.slip_payment_reconciliation, ("das_guia", "das_detalhe", "das_pagamento")),
}


def report(name: str, tables: Mapping[str, DataFrame], **params) -> DataFrame:
    """Run report ``name`` on ``tables`` with keyword parameters such as ``town`` or ``status``."""
    if name not in REPORTS:
        raise KeyError(f"unknown report {name!r}; known: {', '.join(sorted(REPORTS))}")
    fn, needed = REPORTS[name]
    missing = [t for t in needed if t not in tables]
    if missing:
        raise KeyError(f"report {name!r} needs tables {missing}")
    allowed = set(signature(fn).parameters) - {"self"}
    unknown = set(params) - allowed
    if unknown:
        raise TypeError(f"report {name!r} takes no parameters {sorted(unknown)}")
    return fn(*[tables[t] for t in needed], **params)
