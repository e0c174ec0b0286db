"""Small-business tax declarations: current versions, municipal scopes and reports.

A company (tax-id root, the first 8 characters) files one declaration per
assessment period ``PA``; a refiling gets a greater id and supersedes the
earlier one.  Each declaration names the company's establishments (record
03000) with their town, their activities (03100), tax bands A/B/C (03110,
03120, 03130), band-A exemptions and reductions (03111, 03112) and slip
profiles (01100).

"Latest" has three meanings here, each kept on purpose:

* **current declaration**: the greatest id per company root and period, over
  all towns (``current_ids``);
* **latest establishment filing**: the greatest id per establishment and
  period, ranked over all towns *before* keeping those in a town
  (``municipal_scope``), so an establishment refiled elsewhere drops out;
* **audit winner**: the greatest id per establishment and period *after* the
  audit filters (``iss_audit``), so a superseded filing may win.

Scale notes: ids are ranked either by ``groupBy().max()``, which combines
map-side, or by ``row_number() == 1``, which Spark turns into a partial
``WindowGroupLimit`` before the shuffle; neither sends a hot key's rows to one
task.  Scope filters on ``Cod_TOM`` are plain string equalities, pushed into
the Parquet scan.  Joins are left to adaptive execution, which broadcasts a
side only when its measured size is under the broadcast threshold.  It splits
a hot key only where both inputs of a join are read from storage, not where one
is itself a join or an aggregate on the same key; so the ids in scope are
written first, and the large record tables are joined once, to the written ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicdata import runtime
from civicdata.functions.columns import company_root, compact_date, integer_or_null
from civicdata.operators.frames import (
    code_equals, latest_in_scope, latest_per_key, payment_summary, where_period,
)

DEFAULT_TOWN = "6291"

DECLARATION_COLUMNS = ["Pgdasd_ID_Declaracao", "Pgdasd_Dt_Transmissao", "Cnpjmatriz", "PA", "Rpa",
                       "Operacao", "Regime", "RpaC"]
TAXES = ["COFINS", "CSLL", "ICMS", "INSS", "IPI", "IRPJ", "ISS", "PIS"]
ASSESSED = [f"Valor_apurado_de_{t}" for t in TAXES]
BAND_RECORDS = {"03110": "A", "03120": "B", "03130": "C"}
# Placeholder status codes that bands B and C carry in the stacked tax table.
BAND_B_STATUS, BAND_C_STATUS = "88", "77"


# --------------------------------------------------------------------------
# Building blocks
# --------------------------------------------------------------------------

def current_ids(decl: DataFrame) -> DataFrame:
    """``(CNPJ_BASICO, PA, Pgdasd_ID_Declaracao)``: the greatest id per company root and period."""
    return (decl.groupBy(company_root("Cnpjmatriz").alias("CNPJ_BASICO"), "PA")
            .agg(F.max("Pgdasd_ID_Declaracao").alias("Pgdasd_ID_Declaracao")))


def local_ids(estab: DataFrame, town: str) -> DataFrame:
    """Declaration ids with an establishment whose ``Cod_TOM`` equals ``town`` exactly."""
    return estab.filter(F.col("Cod_TOM") == F.lit(town)).select("id_pgdas")


def current_local_ids(decl: DataFrame, estab: DataFrame, town: str) -> DataFrame:
    """One row per declaration id that is current and has an establishment in ``town``."""
    cur = current_ids(decl).select(F.col("Pgdasd_ID_Declaracao").alias("id_pgdas"))
    return cur.join(local_ids(estab, town), "id_pgdas", "left_semi")


def _stored(ids: DataFrame, name: str) -> DataFrame:
    """Write a set of ids, so that a hot id is split in the join of a large table with it."""
    return runtime.cut_lineage(ids, ids.sparkSession, f"tax/{name}")


def municipal_scope(estab: DataFrame, town: str, pa_from: str | None = None,
                    pa_to: str | None = None) -> DataFrame:
    """Latest establishment filing per ``(CNPJ, PA)`` over all towns, kept if it lies in ``town``.

    Period bounds are applied first: ``PA`` is part of the ranking key, so
    this changes no winner and lets the bounds reach the scan.
    """
    estab = where_period(estab, pa_from, pa_to)
    return latest_in_scope(estab, ["CNPJ", "PA"], "id_pgdas", F.col("Cod_TOM") == F.lit(town))


def _distinct_declarations(decl: DataFrame) -> DataFrame:
    # Rows equal in id are exact copies, so the distinct rows are one row per id.
    # A whole-row distinct plans as a hash aggregate; keeping one row per id
    # with dropDuplicates would need a sort-based aggregate over string columns.
    return decl.distinct()


# --------------------------------------------------------------------------
# Current versions
# --------------------------------------------------------------------------

def latest_declaration_ids(decl: DataFrame) -> DataFrame:
    """The current declaration id of every company root and period, across all towns."""
    return current_ids(decl)


def latest_establishment_filing(estab: DataFrame) -> DataFrame:
    """For every establishment and period, its row from the latest filing (no town filter)."""
    return latest_per_key(estab, ["CNPJ", "PA"], "id_pgdas").select("id_pgdas", "CNPJ", "PA", "Uf", "Cod_TOM")


def declaration_refiling_history(decl: DataFrame) -> DataFrame:
    """Per company root and period: number of filings, first and current id and their send times."""
    return (decl.groupBy(company_root("Cnpjmatriz").alias("CNPJ_BASICO"), "PA")
            .agg(F.count_distinct("Pgdasd_ID_Declaracao").alias("declaracoes"),
                 F.min("Pgdasd_ID_Declaracao").alias("primeira"),
                 F.max("Pgdasd_ID_Declaracao").alias("atual"),
                 F.min("Pgdasd_Dt_Transmissao").alias("primeira_transmissao"),
                 F.max("Pgdasd_Dt_Transmissao").alias("ultima_transmissao")))


VALID_PERIOD = r"^[0-9]{4}(0[1-9]|1[0-2])$"


def declaration_gaps(decl: DataFrame) -> DataFrame:
    """Months with no declaration between a company's first and last declared period.

    The calendar of each company is generated from its own bounds, so the
    work grows with the number of company-months, not with the data volume.
    """
    filed = (decl.filter(F.col("PA").rlike(VALID_PERIOD))
             .select(company_root("Cnpjmatriz").alias("CNPJ_BASICO"), "PA").distinct())
    bounds = filed.groupBy("CNPJ_BASICO").agg(F.min("PA").alias("lo"), F.max("PA").alias("hi"))
    months = bounds.select(
        "CNPJ_BASICO",
        F.explode(F.sequence(F.to_date("lo", "yyyyMM"), F.to_date("hi", "yyyyMM"),
                             F.expr("INTERVAL 1 MONTH"))).alias("mes"))
    calendar = months.select("CNPJ_BASICO", F.date_format("mes", "yyyyMM").alias("PA"))
    return calendar.join(filed, ["CNPJ_BASICO", "PA"], "left_anti")


def trailing_revenue(decl: DataFrame, months: int = 12) -> DataFrame:
    """Record 02000, ``(id_pgdas, PA, rbt12)``: revenue of the ``months`` calendar months before each declaration.

    Only the company's current declarations count, missing months and null
    revenues add nothing, and the declared month itself is left out.  The window
    runs over one row per company and month, whatever the number of refilings.
    """
    filed = decl.filter(F.col("PA").rlike(VALID_PERIOD)).select(
        company_root("Cnpjmatriz").alias("CNPJ_BASICO"), "PA", F.col("Pgdasd_ID_Declaracao").alias("id_pgdas"), "Rpa")
    month = F.substring("PA", 1, 4).cast("int") * 12 + F.substring("PA", 5, 2).cast("int")
    before = Window.partitionBy("CNPJ_BASICO").orderBy("month").rangeBetween(-months, -1)
    sums = (filed.groupBy("CNPJ_BASICO", "PA").agg(F.max_by("Rpa", "id_pgdas").alias("Rpa")).withColumn("month", month)
            .select("CNPJ_BASICO", "PA", F.coalesce(F.sum("Rpa").over(before), F.lit(0.0)).alias("rbt12")))
    ids = filed.select("id_pgdas", "CNPJ_BASICO", "PA").distinct()
    return _stored(ids, "filed").join(_stored(sums, "trailing"), ["CNPJ_BASICO", "PA"]).select("id_pgdas", "PA", "rbt12")


def establishment_town_stays(estab: DataFrame) -> DataFrame:
    """The periods during which each establishment belonged to one town, from its latest filing of every period.

    A stay is a run of periods with the same town; months without a filing don't
    end it, and going back to a former town begins a new one.
    """
    latest = estab.groupBy("CNPJ", "PA").agg(F.max_by("Cod_TOM", "id_pgdas").alias("Cod_TOM"))
    in_order = Window.partitionBy("CNPJ").orderBy("PA")
    moved = (~F.col("Cod_TOM").eqNullSafe(F.lag("Cod_TOM").over(in_order))).cast("int")
    stays = latest.withColumn("moved", moved).withColumn("stay", F.sum("moved").over(in_order))
    return stays.groupBy("CNPJ", "stay").agg(
        F.min("PA").alias("inicio"), F.max("PA").alias("fim"), F.min("Cod_TOM").alias("Cod_TOM"),
        F.count("*").alias("periodos")).drop("stay")


def establishment_town_moves(estab: DataFrame) -> DataFrame:
    """Establishments whose latest filing of a period names another town than the earliest one."""
    ends = (estab.groupBy("CNPJ", "PA")
            .agg(F.min("id_pgdas").alias("id_anterior"),
                 F.min_by("Cod_TOM", "id_pgdas").alias("cod_tom_anterior"),
                 F.max("id_pgdas").alias("id_atual"),
                 F.max_by("Cod_TOM", "id_pgdas").alias("cod_tom_atual")))
    return ends.filter(~F.col("cod_tom_anterior").eqNullSafe(F.col("cod_tom_atual")))


def declared_vs_registered_municipality(estab: DataFrame, registry: DataFrame) -> DataFrame:
    """Establishments whose latest declared town differs from the registry's town."""
    latest = latest_per_key(estab, ["CNPJ"], F.struct("PA", "id_pgdas")) \
        .select("CNPJ", "PA", "id_pgdas", "Cod_TOM")
    reg = (registry.select(F.concat("CNPJ_BASICO", "CNPJ_ORDEM", "CNPJ_DV").alias("CNPJ"), "MUNICIPIO")
           .filter(F.col("CNPJ").isNotNull())
           .groupBy("CNPJ").agg(F.min("MUNICIPIO").alias("MUNICIPIO")))
    return (latest.join(reg, "CNPJ")
            .filter(~F.col("MUNICIPIO").eqNullSafe(F.col("Cod_TOM")))
            .select("CNPJ", "PA", "id_pgdas", "Cod_TOM", "MUNICIPIO"))


# --------------------------------------------------------------------------
# Municipal scope (latest establishment filing in a town)
# --------------------------------------------------------------------------

def municipal_assessments(decl: DataFrame, estab: DataFrame, town: str = DEFAULT_TOWN) -> DataFrame:
    """The eight declaration columns once per scope establishment (fan-out kept on purpose)."""
    scope = _stored(municipal_scope(estab, town).select(F.col("id_pgdas").alias("Pgdasd_ID_Declaracao")), "scope")
    found = _distinct_declarations(decl.join(scope, "Pgdasd_ID_Declaracao", "left_semi"))
    return scope.join(found, "Pgdasd_ID_Declaracao").select(*DECLARATION_COLUMNS)


def activity_revenue(activities: DataFrame, decl: DataFrame, estab: DataFrame,
                     town: str = DEFAULT_TOWN) -> DataFrame:
    """All activity rows of the declarations in the municipal assessment, repeated per assessment row.

    Activities of establishments in other towns are included; nothing is summed.
    """
    ids = municipal_assessments(decl, estab, town).select(F.col("Pgdasd_ID_Declaracao").alias("id_pgdas"))
    return activities.join(_stored(ids, "assessed"), "id_pgdas").select(*activities.columns)


def municipal_extract(spark: SparkSession, tables: dict[str, DataFrame], town: str, out: str,
                      pa_from: str | None = None, pa_to: str | None = None) -> DataFrame:
    """Write the municipal extract of the declaration lake under ``out`` and return the scope.

    The scope (latest filing per establishment and period, lying in the town)
    is written first and every other output is joined to the written copy,
    so it is computed once and later outputs survive executor loss.

    Datasets, one per record type: ``03000`` scope, ``00000`` declarations and
    ``02000`` trailing revenue (one copy per scope row; the latter only where
    ``tables`` holds ``pgdas_receita_anterior``), ``03100`` activities, bands
    ``03110``, ``03120`` and ``03130``, exemptions ``03111`` and reductions
    ``03112``; record rows match the scope on declaration id and CNPJ, every input
    occurrence kept.
    """
    out = out.rstrip("/")
    scope_path = f"{out}/03000"
    municipal_scope(tables["pgdas_estabelecimento"], town, pa_from, pa_to) \
        .write.mode("overwrite").parquet(scope_path)
    scope = spark.read.parquet(scope_path)

    ids = scope.select(F.col("id_pgdas").alias("Pgdasd_ID_Declaracao"))
    decl = _distinct_declarations(tables["pgdas_declaracao"].join(ids, "Pgdasd_ID_Declaracao", "left_semi"))
    ids.join(decl, "Pgdasd_ID_Declaracao").select(*DECLARATION_COLUMNS) \
        .write.mode("overwrite").parquet(f"{out}/00000")

    keys = scope.select("id_pgdas", "CNPJ")
    tables["pgdas_atividade"].join(keys, ["id_pgdas", "CNPJ"], "left_semi") \
        .write.mode("overwrite").parquet(f"{out}/03100")
    for name, records in (("pgdas_faixa", list(BAND_RECORDS)), ("pgdas_beneficio", ["03111", "03112"])):
        # The large table is read once; its rows in scope are then written by record type.
        found = _stored(tables[name].filter(F.col("registro").isin(records))
                        .join(keys, ["id_pgdas", "CNPJ"], "left_semi"), "extract")
        for record in records:
            found.filter(F.col("registro") == record).write.mode("overwrite").parquet(f"{out}/{record}")
    if "pgdas_receita_anterior" in tables:
        scope.select("id_pgdas").join(tables["pgdas_receita_anterior"], "id_pgdas") \
            .write.mode("overwrite").parquet(f"{out}/02000")
    return scope


# --------------------------------------------------------------------------
# Service-tax audits
# --------------------------------------------------------------------------

AUDIT_COLUMNS = ["CNPJ", "id_pgdas", "tipo_ativ", "Valor_Atividade", "ISS", "Aliquota_apurada_de_ISS",
                 "Valor_apurado_de_ISS", "PA", "Uf", "Cod_TOM"]


def audit_places(estab: DataFrame, *by: Column) -> DataFrame:
    """One place per declaration (and group ``by``): the smallest state and town, which is how ties end."""
    place = F.min(F.struct(F.col("Uf").isNull(), "Uf", "Cod_TOM"))
    found = estab.groupBy("id_pgdas", *by).agg(place.alias("place"))
    return found.select(*(c for c in found.columns if c != "place"), "place.Uf", "place.Cod_TOM")


def audited_activities(faixa: DataFrame, places: DataFrame, status: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Band-A activities with an ISS status and no destination town, of the declarations in ``places``.

    One row per ``by``, CNPJ and period: the greatest id after filtering.
    """
    band = (faixa.filter((F.col("registro") == "03110") & (F.col("Cod_TOM") == F.lit(""))
                         & code_equals("ISS", status))
            .select("CNPJ", "id_pgdas", "tipo_ativ", F.col("Valor").alias("Valor_Atividade"), "ISS",
                    F.col("Aliquota_apurada_de_ISS").cast("double").alias("Aliquota_apurada_de_ISS"),
                    "Valor_apurado_de_ISS", "PA"))
    tiebreak = ["tipo_ativ", "Valor_Atividade", "Aliquota_apurada_de_ISS", "Valor_apurado_de_ISS"]
    return latest_per_key(band.join(_stored(places, "places"), "id_pgdas"), [*by, "CNPJ", "PA"], "id_pgdas",
                          tiebreak).select(*by, *AUDIT_COLUMNS)


def iss_audit(faixa: DataFrame, estab: DataFrame, status: str = "11", town: str = DEFAULT_TOWN) -> DataFrame:
    """Band-A activities with an ISS status and no destination town, in declarations with an
    establishment in the town; one row per (CNPJ, PA), the greatest id after filtering.

    The establishment is matched on the declaration id alone, not the CNPJ, so a
    branch may take a sibling's town: that is the audit's definition.
    """
    return audited_activities(faixa, audit_places(estab.filter(code_equals("Cod_TOM", town))), status)


def with_benefits(audited: DataFrame, benefit: DataFrame) -> DataFrame:
    """Add reduction (03112) and exemption (03111) amounts to stored audit rows.

    An activity with several of them shows the smallest, nulls last; they are
    looked up for the audited rows only.
    """
    key = ["id_pgdas", "tipo_ativ"]
    benefit = benefit.filter(F.col("registro").isin("03111", "03112")).join(audited, key, "left_semi")
    reduction = F.struct(F.col("Valor").isNull(), "Valor", F.col("Red").isNull(), "Red")
    amounts = benefit.groupBy(*key).agg(
        F.min(F.when(F.col("registro") == "03112", reduction)).alias("reduction"),
        F.min(F.when(F.col("registro") == "03111", F.col("Valor"))).alias("Valor_Ex"))
    return audited.join(amounts, key, "left").select(
        *audited.columns, F.col("reduction.Valor").alias("Valor_Red"), F.col("reduction.Red").alias("Perc_Red"), "Valor_Ex")


def iss_audit_exempt_reduced(faixa: DataFrame, estab: DataFrame, benefit: DataFrame,
                             town: str = DEFAULT_TOWN) -> DataFrame:
    """The status-45 audit with reduction (03112) and exemption (03111) amounts per activity."""
    return with_benefits(_stored(iss_audit(faixa, estab, "45", town), "audited"), benefit)


def iss_rate_outliers(faixa: DataFrame, estab: DataFrame, limit: float = 1.0) -> DataFrame:
    """Band-A activities taxed more than ``limit`` percentage points off the usual service-tax rate.

    The usual rate is the median among the same activity in the same town and
    period, over the latest filing of every establishment.  The exact median
    holds one count per distinct rate, and rates are few.
    """
    places = _stored(latest_establishment_filing(estab).select("id_pgdas", "CNPJ", "PA", "Cod_TOM"), "filings")
    rate, group = F.col("Aliquota_apurada_de_ISS"), ["Cod_TOM", "PA", "tipo_ativ"]
    band = faixa.filter((F.col("registro") == "03110") & rate.isNotNull()).select(
        "id_pgdas", "CNPJ", "tipo_ativ", "Valor", "ISS", rate.cast("double").alias("Aliquota_apurada_de_ISS"))
    rates = _stored(band.join(places, ["id_pgdas", "CNPJ"]), "rates")
    usual = _stored(rates.groupBy(*group).agg(F.median(rate).alias("aliquota_usual")), "usual_rates")
    return (rates.join(usual, group).withColumn("diferenca", rate - F.col("aliquota_usual"))
            .filter(F.abs("diferenca") > limit)
            .select(*group, "CNPJ", "id_pgdas", "Valor", "ISS", rate, "aliquota_usual", "diferenca"))


# --------------------------------------------------------------------------
# Reports on current, local declarations
# --------------------------------------------------------------------------

def current_declarations(decl: DataFrame, estab: DataFrame, town: str = DEFAULT_TOWN) -> DataFrame:
    """Current declarations with an establishment in the town, once per declaration."""
    ids = current_local_ids(decl, estab, town).withColumnRenamed("id_pgdas", "Pgdasd_ID_Declaracao")
    return _distinct_declarations(decl.join(ids, "Pgdasd_ID_Declaracao", "left_semi")).select(*DECLARATION_COLUMNS)


def slip_profiles(profiles: DataFrame, decl: DataFrame, estab: DataFrame, town: str = DEFAULT_TOWN) -> DataFrame:
    """Slip-profile rows (01100) of current, local declarations; input repeats kept, no fan-out."""
    return profiles.join(_stored(current_local_ids(decl, estab, town), "current"), "id_pgdas", "left_semi")


def establishment_revenue(activities: DataFrame, decl: DataFrame, estab: DataFrame,
                          town: str = DEFAULT_TOWN, fan_out: bool = True) -> DataFrame:
    """Activity rows (03100) of current declarations, once per local establishment of the declaration.

    The repetition is the report's definition (one copy per local
    establishment), so sums over it overcount;
    ``fan_out=False`` returns each activity row once instead.
    """
    cur = current_ids(decl).select(F.col("Pgdasd_ID_Declaracao").alias("id_pgdas"))
    local = estab.filter(F.col("Cod_TOM") == F.lit(town)).select("id_pgdas", "CNPJ").distinct()
    ids = _stored(local.join(cur, "id_pgdas", "left_semi").select("id_pgdas"), "current")
    return activities.join(ids, "id_pgdas", "inner" if fan_out else "left_semi").select(*activities.columns)


def taxes_by_band(faixa: DataFrame, decl: DataFrame, estab: DataFrame, town: str = DEFAULT_TOWN) -> DataFrame:
    """Bands A, B and C of current, local declarations in one table of statuses and amounts.

    Band A keeps its status codes; every status of band B is '88' and of band
    C '77'.  One scan of the band table with a conditional projection does
    what a three-branch union would, without reading the table three times.
    """
    rows = faixa.filter(F.col("registro").isin(*BAND_RECORDS)) \
        .join(_stored(current_local_ids(decl, estab, town), "current"), "id_pgdas", "left_semi")
    reg = F.col("registro")
    statuses = [F.when(reg == "03120", F.lit(BAND_B_STATUS)).when(reg == "03130", F.lit(BAND_C_STATUS))
                .otherwise(F.col(t)).alias(t) for t in TAXES]
    return rows.select("CNPJ", "id_pgdas", "tipo_ativ", *statuses, *ASSESSED, "PA")


def payment_date(c="data_arrecadacao"):
    """Bank payment date from ``yyyyMMdd`` text; ``'00000000'``, null or invalid give null."""
    return compact_date(c)


def paid_slips(payments: DataFrame, profiles: DataFrame, decl: DataFrame, estab: DataFrame,
               town: str = DEFAULT_TOWN) -> DataFrame:
    """Payment summary of the slips of current, local declarations; unpaid slips are absent.

    ``valor_total_pago`` sums the amounts as given (integer cents), unscaled.
    """
    slips = slip_profiles(profiles, decl, estab, town).select(F.col("num_guia").alias("numero_das")).distinct()
    # Summed before the join: a slip with very many payments is then a single row.
    paid = payment_summary(payments, "numero_das", payment_date(), integer_or_null("valor_total_das"))
    return paid.join(slips, "numero_das", "left_semi")


def municipal_iss_by_period(faixa: DataFrame, estab: DataFrame, decl: DataFrame,
                            town: str = DEFAULT_TOWN) -> DataFrame:
    """Service tax assessed per period by establishments located in the town (current declarations)."""
    cur = current_ids(decl).select(F.col("Pgdasd_ID_Declaracao").alias("id_pgdas"))
    local = estab.filter(F.col("Cod_TOM") == F.lit(town)).select("id_pgdas", "CNPJ")
    keys = _stored(local.join(cur, "id_pgdas", "left_semi"), "current")
    rows = faixa.filter(F.col("registro") == "03110").join(keys, ["id_pgdas", "CNPJ"], "left_semi")
    return rows.groupBy("PA").agg(F.count_distinct("CNPJ").alias("estabelecimentos"),
                                  F.sum("Valor_apurado_de_ISS").alias("iss_apurado"),
                                  F.sum("Valor").alias("receita"))


def iss_due_to_municipality(faixa: DataFrame, decl: DataFrame, town: str = DEFAULT_TOWN) -> DataFrame:
    """Service tax that other towns' establishments declare as due to the town, per period."""
    cur = current_ids(decl).select(F.col("Pgdasd_ID_Declaracao").alias("id_pgdas"))
    rows = (faixa.filter((F.col("registro") == "03110") & (F.col("Cod_TOM") == F.lit(town)))
            .join(cur, "id_pgdas", "left_semi"))
    return rows.groupBy("PA").agg(F.count_distinct("CNPJ").alias("empresas"),
                                  F.sum("Valor_apurado_de_ISS").alias("iss_devido"),
                                  F.sum("Valor").alias("receita"))


def approx_distinct_companies_by_period(estab: DataFrame, lg_k: int = 15) -> DataFrame:
    """Approximate distinct establishments per town and period.

    Uses mergeable HLL sketches (2^lg_k buckets, about 0.6% relative error
    at the default) that keep exact lists while a group is small, so small
    towns are counted exactly and large ones within the sketch's error.
    """
    return estab.groupBy("Cod_TOM", "PA").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("CNPJ", lg_k)).cast("double").alias("estimativa"))


def declaration_revenue_anomaly(decl: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Score each current declaration's revenue against the company's own filing history.

    The score is the robust z-score ``0.6745 * (Rpa - median) / MAD`` over the
    company's current declarations, with median and median absolute deviation
    from mergeable quantile sketches (bounded memory even for a company with a
    third of all filings).  ``anomala`` flags ``|score| >= threshold``; a
    company with fewer than three declarations or no spread is not scored.
    """
    cur = current_ids(decl).select(F.col("Pgdasd_ID_Declaracao"))
    rows = _stored(_distinct_declarations(decl.join(cur, "Pgdasd_ID_Declaracao", "left_semi"))
                   .select("Pgdasd_ID_Declaracao", company_root("Cnpjmatriz").alias("CNPJ_BASICO"), "PA", "Rpa"), "revenue")
    center = _stored(rows.groupBy("CNPJ_BASICO").agg(
        F.percentile_approx("Rpa", 0.5, 10000).alias("mediana"), F.count("Rpa").alias("n")), "medians")
    dev = _stored(rows.join(center, "CNPJ_BASICO").withColumn("_abs", F.abs(F.col("Rpa") - F.col("mediana"))), "deviations")
    spread = _stored(dev.groupBy("CNPJ_BASICO").agg(F.percentile_approx("_abs", 0.5, 10000).alias("mad")), "spreads")
    scored = dev.join(spread, "CNPJ_BASICO").withColumn(
        "score", F.when((F.col("n") >= 3) & (F.col("mad") > 0),
                        F.lit(0.6745) * (F.col("Rpa") - F.col("mediana")) / F.col("mad")))
    return scored.select("Pgdasd_ID_Declaracao", "CNPJ_BASICO", "PA", "Rpa", "mediana", "mad", "score",
                         (F.abs(F.col("score")) >= F.lit(threshold)).alias("anomala"))


# --------------------------------------------------------------------------
# Jobs over a folder of tables
# --------------------------------------------------------------------------

def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [runtime.load(spark, root, n) for n in names]


def latest_declaration_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_declaration_ids(*_t(spark, root, "pgdas_declaracao"))


def latest_establishment_filing_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_establishment_filing(*_t(spark, root, "pgdas_estabelecimento"))


def declaration_refiling_history_job(spark: SparkSession, root: str) -> DataFrame:
    return declaration_refiling_history(*_t(spark, root, "pgdas_declaracao"))


def declaration_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return declaration_gaps(*_t(spark, root, "pgdas_declaracao"))


def establishment_town_moves_job(spark: SparkSession, root: str) -> DataFrame:
    return establishment_town_moves(*_t(spark, root, "pgdas_estabelecimento"))


def establishment_town_stays_job(spark: SparkSession, root: str) -> DataFrame:
    return establishment_town_stays(*_t(spark, root, "pgdas_estabelecimento"))


def declared_vs_registered_municipality_job(spark: SparkSession, root: str) -> DataFrame:
    return declared_vs_registered_municipality(*_t(spark, root, "pgdas_estabelecimento", "estabelecimento_rfb"))


def municipal_assessments_job(spark: SparkSession, root: str, town: str = DEFAULT_TOWN) -> DataFrame:
    return municipal_assessments(*_t(spark, root, "pgdas_declaracao", "pgdas_estabelecimento"), town)


def activity_revenue_job(spark: SparkSession, root: str, town: str = DEFAULT_TOWN) -> DataFrame:
    return activity_revenue(*_t(spark, root, "pgdas_atividade", "pgdas_declaracao", "pgdas_estabelecimento"),
                            town)


EXTRACT_TABLES = ("pgdas_estabelecimento", "pgdas_declaracao", "pgdas_atividade", "pgdas_faixa", "pgdas_beneficio")


def municipal_extract_job(spark: SparkSession, root: str, town: str = DEFAULT_TOWN,
                          pa_from: str | None = None, pa_to: str | None = None,
                          out: str | None = None) -> DataFrame:
    tables = {n: runtime.load(spark, root, n) for n in EXTRACT_TABLES}
    out = out or runtime.new_dir(spark, f"municipal_extract/{town}")
    return municipal_extract(spark, tables, town, out, pa_from, pa_to)


def municipal_trailing_revenue_job(spark: SparkSession, root: str, town: str = DEFAULT_TOWN,
                                   out: str | None = None) -> DataFrame:
    """Write the municipal extract with record 02000 computed from the declarations, and return that record."""
    tables = {n: runtime.load(spark, root, n) for n in EXTRACT_TABLES}
    tables["pgdas_receita_anterior"] = trailing_revenue(tables["pgdas_declaracao"])
    out = (out or runtime.new_dir(spark, f"municipal_extract/{town}")).rstrip("/")
    municipal_extract(spark, tables, town, out)
    return spark.read.parquet(f"{out}/02000")


def iss_audit_job(spark: SparkSession, root: str, status: str = "11", town: str = DEFAULT_TOWN,
                  out: str | None = None) -> DataFrame:
    result = iss_audit(*_t(spark, root, "pgdas_faixa", "pgdas_estabelecimento"), status, town)
    out = out or runtime.new_dir(spark, f"iss_audit/{town}/{status}")
    result.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def iss_audit_exempt_reduced_job(spark: SparkSession, root: str, town: str = DEFAULT_TOWN) -> DataFrame:
    return iss_audit_exempt_reduced(*_t(spark, root, "pgdas_faixa", "pgdas_estabelecimento", "pgdas_beneficio"),
                                    town)


def iss_rate_outliers_job(spark: SparkSession, root: str, limit: float = 1.0) -> DataFrame:
    return iss_rate_outliers(*_t(spark, root, "pgdas_faixa", "pgdas_estabelecimento"), limit)


def current_declarations_job(spark: SparkSession, root: str, town: str = DEFAULT_TOWN) -> DataFrame:
    return current_declarations(*_t(spark, root, "pgdas_declaracao", "pgdas_estabelecimento"), town)


def slip_profiles_job(spark: SparkSession, root: str, town: str = DEFAULT_TOWN) -> DataFrame:
    return slip_profiles(*_t(spark, root, "pgdas_perfil_das", "pgdas_declaracao", "pgdas_estabelecimento"), town)


def establishment_revenue_job(spark: SparkSession, root: str, town: str = DEFAULT_TOWN) -> DataFrame:
    return establishment_revenue(
        *_t(spark, root, "pgdas_atividade", "pgdas_declaracao", "pgdas_estabelecimento"), town)


def taxes_by_band_job(spark: SparkSession, root: str, town: str = DEFAULT_TOWN) -> DataFrame:
    return taxes_by_band(*_t(spark, root, "pgdas_faixa", "pgdas_declaracao", "pgdas_estabelecimento"), town)


def paid_slips_job(spark: SparkSession, root: str, town: str = DEFAULT_TOWN) -> DataFrame:
    return paid_slips(*_t(spark, root, "das_pagamento", "pgdas_perfil_das", "pgdas_declaracao",
                          "pgdas_estabelecimento"), town)


def municipal_iss_by_period_job(spark: SparkSession, root: str, town: str = DEFAULT_TOWN) -> DataFrame:
    return municipal_iss_by_period(*_t(spark, root, "pgdas_faixa", "pgdas_estabelecimento", "pgdas_declaracao"),
                                   town)


def iss_due_to_municipality_job(spark: SparkSession, root: str, town: str = DEFAULT_TOWN) -> DataFrame:
    return iss_due_to_municipality(*_t(spark, root, "pgdas_faixa", "pgdas_declaracao"), town)


def approx_distinct_companies_by_period_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_companies_by_period(*_t(spark, root, "pgdas_estabelecimento"))


def declaration_revenue_anomaly_job(spark: SparkSession, root: str) -> DataFrame:
    return declaration_revenue_anomaly(*_t(spark, root, "pgdas_declaracao"))
