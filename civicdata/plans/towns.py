"""The tax reports of every municipality in one run.

Each report is computed once for all towns, with the town as a column, and
written as one dataset partitioned by it: ``<out>/<report>/municipio=<town>``.
A town's folder holds what the report of that town alone returns.  So the large
record tables are read once, not once per town.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicdata import runtime
from civicdata.functions.columns import integer_or_null
from civicdata.operators.frames import latest_per_key, payment_summary
from civicdata.plans import slips, tax
from civicdata.sources.lake import read_partitioned
from civicdata.sources.sinks import rebalanced

TOWN = "municipio"
TABLES = (*tax.EXTRACT_TABLES, "pgdas_perfil_das", "das_guia", "das_detalhe", "das_pagamento")
# Overview column -> the report whose rows it counts.
FIGURES = {"estabelecimentos": "municipal_extract/03000", "declaracoes": "current_declarations", "retidas": "iss_audit",
           "guias": "municipal_slips", "guias_pagas": "paid_slips"}


def extracts(tables: dict[str, DataFrame]) -> Iterator[tuple[str, DataFrame]]:
    """The municipal extract, one dataset per record type."""
    stored = lambda df, name: runtime.cut_lineage(df, df.sparkSession, f"towns/{name}")
    scope = stored(latest_per_key(tables["pgdas_estabelecimento"], ["CNPJ", "PA"], "id_pgdas")
                   .withColumn(TOWN, F.col("Cod_TOM")).filter(F.col(TOWN).isNotNull()), "scope")
    yield "03000", scope
    declarations = tables["pgdas_declaracao"].distinct().withColumnRenamed("Pgdasd_ID_Declaracao", "id_pgdas")
    yield "00000", declarations.join(scope.select("id_pgdas", TOWN), "id_pgdas").withColumnRenamed(
        "id_pgdas", "Pgdasd_ID_Declaracao").select(*tax.DECLARATION_COLUMNS, TOWN)
    keys = stored(scope.select("id_pgdas", "CNPJ", TOWN).distinct(), "keys")
    local = lambda df: df.join(keys, ["id_pgdas", "CNPJ"]).select(*df.columns, TOWN)
    yield "03100", local(tables["pgdas_atividade"])
    for name, records in (("pgdas_faixa", list(tax.BAND_RECORDS)), ("pgdas_beneficio", ["03111", "03112"])):
        found = stored(local(tables[name].filter(F.col("registro").isin(records))), "records")
        for record in records:
            yield record, found.filter(F.col("registro") == record)


def all_reports(tables: dict[str, DataFrame]) -> Iterator[tuple[str, DataFrame]]:
    """``(name, rows)`` of every report, the rows with the town they belong to in ``municipio``."""
    spark = tables["pgdas_estabelecimento"].sparkSession
    stored = lambda df, name: runtime.cut_lineage(df, spark, f"towns/{name}")
    estab = tables["pgdas_estabelecimento"].filter("Cod_TOM IS NOT NULL")
    for record, rows in extracts(tables):
        yield f"municipal_extract/{record}", rows

    ids = tax.current_ids(tables["pgdas_declaracao"]).select(F.col("Pgdasd_ID_Declaracao").alias("id_pgdas"))
    current = stored(estab.select("id_pgdas", F.col("Cod_TOM").alias(TOWN)).distinct()
                     .join(ids, "id_pgdas", "left_semi"), "current")
    declarations = tables["pgdas_declaracao"].distinct()
    yield "current_declarations", declarations.join(
        current.withColumnRenamed("id_pgdas", "Pgdasd_ID_Declaracao"), "Pgdasd_ID_Declaracao").select(
        *tax.DECLARATION_COLUMNS, TOWN)

    # Audits and slips compare town codes as numbers, so codes that differ in leading zeros share their rows.
    code = F.col("Cod_TOM").try_cast("bigint").alias("code")
    towns = stored(estab.select(F.col("Cod_TOM").alias(TOWN), code).distinct(), "codes")
    places = stored(tax.audit_places(estab, code).join(towns, "code").drop("code"), "places")
    yield "iss_audit", tax.audited_activities(tables["pgdas_faixa"], places, "11", (TOWN,))
    reduced = stored(tax.audited_activities(tables["pgdas_faixa"], places, "45", (TOWN,)), "reduced")
    yield "iss_audit_exempt_reduced", tax.with_benefits(reduced, tables["pgdas_beneficio"])

    details = tables["das_detalhe"].select("NumDas", "PA", F.col("cod_munic").try_cast("bigint").alias("code")).distinct()
    periods = stored(details.join(towns, "code").drop("code"), "slips")
    heads = tables["das_guia"].distinct().join(periods.select("NumDas", TOWN).distinct(), "NumDas")
    yield "municipal_slips", heads.select(*slips.SLIP_COLUMNS, TOWN)
    yield "slip_payment_reconciliation", slips.slips_with_payments(tables["das_guia"], periods, tables["das_pagamento"])

    named = tables["pgdas_perfil_das"].join(current, "id_pgdas").select(F.col("num_guia").alias("numero_das"), TOWN)
    paid = payment_summary(tables["das_pagamento"], "numero_das", tax.payment_date(), integer_or_null("valor_total_das"))
    yield "paid_slips", paid.join(named.distinct(), "numero_das")


def municipal_reports(tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Write all reports of all towns under ``out`` and return an overview row per town.

    A town is a ``Cod_TOM`` of ``pgdas_estabelecimento``.  Its figures are the
    rows of its reports, 0 where a report has none.
    """
    estab, out = tables["pgdas_estabelecimento"], out.rstrip("/")
    spark, schemas = estab.sparkSession, {}
    for name, rows in all_reports(tables):
        rebalanced(rows, [TOWN]).write.mode("overwrite").partitionBy(TOWN).parquet(f"{out}/{name}")
        schemas[name] = rows.schema
    none = F.lit(0).cast("long")
    overview = estab.filter("Cod_TOM IS NOT NULL").select("Cod_TOM").distinct()
    for figure, name in FIGURES.items():
        # An empty code is a folder without a name, which reads as null.
        code = F.coalesce(TOWN, F.lit("")).alias("Cod_TOM")
        counts = read_partitioned(spark, f"{out}/{name}", schemas[name]).groupBy(code).agg(F.count("*").alias(figure))
        overview = overview.join(counts, "Cod_TOM", "left").withColumn(figure, F.coalesce(figure, none))
    return overview


def municipal_reports_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    tables = {name: runtime.load(spark, root, name) for name in TABLES}
    return municipal_reports(tables, out or runtime.new_dir(spark, "municipal_reports"))
