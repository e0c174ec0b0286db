"""Links between the tables of the tax lake, slips and payments, which nothing enforces when they are loaded.

The keys that a table is referred to by are taken once, stored and shared by
all links to them.  Each referring table is then read once per link; as its
other side is a stored table without repeats, adaptive execution can spread a
key that very many rows share over several tasks.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicdata import runtime


@dataclass(frozen=True)
class Link:
    """Rows of ``table`` should find their ``columns`` among the ``keys`` of ``target`` (rows that meet ``condition``)."""

    table: str
    columns: tuple[str, ...]
    target: str
    keys: tuple[str, ...]
    condition: str = "true"


FILING = ("id_pgdas", "CNPJ")
LINKS = (
    Link("pgdas_estabelecimento", ("id_pgdas",), "pgdas_declaracao", ("Pgdasd_ID_Declaracao",)),
    Link("pgdas_perfil_das", ("id_pgdas",), "pgdas_declaracao", ("Pgdasd_ID_Declaracao",)),
    Link("pgdas_atividade", FILING, "pgdas_estabelecimento", FILING),
    Link("pgdas_faixa", FILING, "pgdas_estabelecimento", FILING),
    Link("pgdas_beneficio", ("id_pgdas", "tipo_ativ"), "pgdas_faixa", ("id_pgdas", "tipo_ativ"), "registro = '03110'"),
    Link("pgdas_perfil_das", ("num_guia",), "das_guia", ("NumDas",)),
    Link("das_detalhe", ("NumDas",), "das_guia", ("NumDas",)),
    Link("das_pagamento", ("numero_das",), "das_guia", ("NumDas",)),
)


def orphans(rows: DataFrame, keys: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Rows whose ``columns`` equal no row of ``keys``; a null in them finds nothing."""
    names = [f"_key{i}" for i in range(len(columns))]
    found = [F.col(c) == F.col(k) for c, k in zip(columns, names)]
    return rows.join(keys.toDF(*names), found, "left_anti")


def check_links(spark: SparkSession, tables: Mapping[str, DataFrame], out: str,
                links: tuple[Link, ...] = LINKS) -> DataFrame:
    """``(tabela, referencia, linhas, orfas)`` per link: its rows, and those that refer to nothing.

    The orphan rows are written to ``<out>/<table>/<target>``, so reports can
    leave them out and somebody can look into them.  A row is judged against the
    whole target, orphans included.
    """
    stored, report = {}, []
    for link in links:
        source = link.target, link.keys, link.condition
        if source not in stored:
            stored[source] = runtime.cut_lineage(
                tables[link.target].filter(link.condition).select(*link.keys).distinct(), spark, "integrity/keys")
        path = f"{out.rstrip('/')}/{link.table}/{link.target}"
        orphans(tables[link.table], stored[source], link.columns).write.mode("overwrite").parquet(path)
        count = F.count("*")
        rows, lost = tables[link.table].agg(count.alias("linhas")), spark.read.parquet(path).agg(count.alias("orfas"))
        report.append((link.table, link.target, rows.first()[0], lost.first()[0]))
    return spark.createDataFrame(report, "tabela string, referencia string, linhas long, orfas long")


def tax_lake_integrity_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Check all links of the tax lake and set the orphan rows aside under ``out``."""
    names = {name for link in LINKS for name in (link.table, link.target)}
    tables = {name: runtime.load(spark, root, name) for name in sorted(names)}
    return check_links(spark, tables, out or runtime.new_dir(spark, "integrity/orphans"))
