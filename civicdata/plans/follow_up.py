"""Following companies up: what they still owe, what they changed afterwards and whether they still file.

Scale notes: record tables are joined to stored sets of declaration ids, so that
a declaration with a large share of the rows is split over tasks; amounts are
summed per declaration or slip before they meet anything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicdata import runtime
from civicdata.functions.columns import company_root, compact_date, from_cents
from civicdata.plans.tax import ASSESSED, DEFAULT_TOWN, TAXES, VALID_PERIOD, current_declarations

MONEY = "decimal(18,2)"
ACTIVE = "02"


def to_cents(amount: Column) -> Column:
    """An exact amount in whole cents; null where the number is not finite or too large."""
    return amount.try_cast(MONEY)


def or_zero(amount: Column) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(MONEY)


def month_number(period: Column) -> Column:
    return F.substring(period, 1, 4).cast("int") * 12 + F.substring(period, 5, 2).cast("int")


def collection_gap(decl: DataFrame, estab: DataFrame, bands: DataFrame, profiles: DataFrame, slips: DataFrame,
                   payments: DataFrame, town: str = DEFAULT_TOWN) -> DataFrame:
    """Assessed tax, slips issued, money received and what is still open, per current declaration of the town.

    A slip counts in full for every declaration that names it.  Every payment and
    band row counts, repeats included.  A slip without a header adds payments only.
    """
    spark = decl.sparkSession
    filed = runtime.cut_lineage(
        current_declarations(decl, estab, town).select(
            "Pgdasd_ID_Declaracao", company_root("Cnpjmatriz").alias("CNPJ_BASICO"), "PA"), spark, "follow_up/filed")
    ids = filed.select(F.col("Pgdasd_ID_Declaracao").alias("id_pgdas")).distinct()
    ids = runtime.cut_lineage(ids, spark, "follow_up/ids")

    taxes = sum((F.coalesce(to_cents(F.col(c)), F.lit(0)) for c in ASSESSED), F.lit(0).cast(MONEY))
    assessed = bands.join(ids, "id_pgdas", "left_semi").groupBy("id_pgdas").agg(F.sum(taxes).alias("apurado"))

    named = runtime.cut_lineage(profiles.filter("num_guia IS NOT NULL").join(ids, "id_pgdas", "left_semi")
                                .select("id_pgdas", F.col("num_guia").alias("slip")).distinct(), spark, "follow_up/slips")
    issued = (slips.select(F.col("NumDas").alias("slip"), "Vltotal").groupBy("slip")
              .agg(F.max(to_cents(F.col("Vltotal"))).alias("emitido")))
    paid = (payments.groupBy(F.col("numero_das").alias("slip"))
            .agg(F.sum(from_cents("valor_total_das")).alias("pago")))
    collected = (named.join(issued, "slip", "left").join(paid, "slip", "left").groupBy("id_pgdas")
                 .agg(F.count("*").alias("guias"), F.sum("emitido").alias("emitido"), F.sum("pago").alias("pago")))
    found = (filed.withColumnRenamed("Pgdasd_ID_Declaracao", "id_pgdas")
             .join(assessed, "id_pgdas", "left").join(collected, "id_pgdas", "left"))
    return found.select(
        F.col("id_pgdas").alias("Pgdasd_ID_Declaracao"), "CNPJ_BASICO", "PA", or_zero(F.col("apurado")).alias("apurado"),
        F.coalesce("guias", F.lit(0)).cast("long").alias("guias"), or_zero(F.col("emitido")).alias("emitido"),
        or_zero(F.col("pago")).alias("pago")).withColumn("em_aberto", (F.col("emitido") - F.col("pago")).cast(MONEY))


def refiling_changes(decl: DataFrame, bands: DataFrame) -> DataFrame:
    """How each refiling changed the assessed taxes: one row per refiling and tax with another amount than before.

    Exact repeats of a band row count once, so that a reload doesn't look like
    a change.  Only declarations of periods that were refiled are summed.
    """
    spark, filing = decl.sparkSession, Window.partitionBy("CNPJ_BASICO", "PA").orderBy("id_atual")
    filings = decl.groupBy(company_root("Cnpjmatriz").alias("CNPJ_BASICO"), "PA",
                           F.col("Pgdasd_ID_Declaracao").alias("id_atual")).agg(
        F.min("Pgdasd_Dt_Transmissao").alias("transmissao"))
    refiled = runtime.cut_lineage(filings.withColumn("id_anterior", F.lag("id_atual").over(filing))
                                  .filter("id_anterior IS NOT NULL"), spark, "follow_up/refiled")
    ids = runtime.cut_lineage(
        refiled.select(F.explode(F.array("id_anterior", "id_atual")).alias("id_pgdas")).distinct(), spark, "follow_up/ids")
    taxes = F.array(*[F.coalesce(F.sum(to_cents(F.col(c))), F.lit(0)).cast(MONEY) for c in ASSESSED])
    amounts = runtime.cut_lineage(bands.join(ids, "id_pgdas", "left_semi").distinct().groupBy("id_pgdas")
                                  .agg(taxes.alias("amounts")), spark, "follow_up/amounts")
    none = F.array(*[F.lit(0).cast(MONEY) for _ in TAXES])
    both = (refiled.join(amounts.toDF("id_anterior", "before"), "id_anterior", "left")
            .join(amounts.toDF("id_atual", "after"), "id_atual", "left"))
    changes = F.arrays_zip(F.array(*map(F.lit, TAXES)).alias("tributo"), F.coalesce("before", none).alias("valor_anterior"),
                           F.coalesce("after", none).alias("valor_atual"))
    return (both.select("CNPJ_BASICO", "PA", "id_anterior", "id_atual", "transmissao", F.inline(changes).alias(
        "tributo", "valor_anterior", "valor_atual")).filter("valor_anterior <> valor_atual")
        .withColumn("diferenca", (F.col("valor_atual") - F.col("valor_anterior")).cast(MONEY)))


def filing_status(estab: DataFrame, registry: DataFrame) -> DataFrame:
    """Active establishments that stopped filing, and inactive ones that still file.

    ``PAROU``: active, but without a filing in the last period of the data;
    ``meses`` counts the calendar months since the last filing.  ``INATIVA``: filed
    for periods after the month in which the registry ended its activity;
    ``meses`` counts these periods.  The periods of an establishment are gathered
    as a set, so they are as few as the months covered.
    """
    filed = estab.filter(F.col("PA").rlike(VALID_PERIOD))
    last = filed.agg(F.max("PA").alias("last")).scalar()
    filed = filed.groupBy("CNPJ").agg(F.collect_set("PA").alias("periods"),
                                      F.max(F.struct("PA", "id_pgdas", "Cod_TOM")).alias("latest"))
    parts = {"CNPJ_BASICO": F.substring("CNPJ", 1, 8), "CNPJ_ORDEM": F.substring("CNPJ", 9, 4),
             "CNPJ_DV": F.expr("substring(CNPJ, 13)")}
    state = F.min(F.struct("SITUACAO_CADASTRAL", "DATA_SITUACAO_CADASTRAL"))
    known = registry.groupBy(*parts).agg(state.alias("state")).select(*parts, "state.*")
    ended = F.date_format(compact_date("DATA_SITUACAO_CADASTRAL"), "yyyyMM")
    active = F.col("SITUACAO_CADASTRAL").eqNullSafe(F.lit(ACTIVE))
    since = month_number(last) - month_number(F.col("latest.PA"))
    after = F.coalesce(F.size(F.filter("periods", lambda period: period > ended)), F.lit(0))
    return (filed.withColumns(parts).join(known, list(parts)).select(
        "CNPJ", "latest.Cod_TOM", "SITUACAO_CADASTRAL", F.when(active, "PAROU").otherwise("INATIVA").alias("situacao"),
        F.col("latest.PA").alias("ultimo_PA"), F.when(active, since).otherwise(after).cast("int").alias("meses"))
        .filter("meses > 0"))


# --------------------------------------------------------------------------
# Jobs over a folder of tables
# --------------------------------------------------------------------------

def collection_gap_job(spark: SparkSession, root: str, town: str = DEFAULT_TOWN) -> DataFrame:
    names = ("pgdas_declaracao", "pgdas_estabelecimento", "pgdas_faixa", "pgdas_perfil_das", "das_guia", "das_pagamento")
    return collection_gap(*(runtime.load(spark, root, name) for name in names), town)


def refiling_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return refiling_changes(runtime.load(spark, root, "pgdas_declaracao"), runtime.load(spark, root, "pgdas_faixa"))


def filing_status_job(spark: SparkSession, root: str) -> DataFrame:
    return filing_status(runtime.load(spark, root, "pgdas_estabelecimento"),
                         runtime.load(spark, root, "estabelecimento_rfb"))
