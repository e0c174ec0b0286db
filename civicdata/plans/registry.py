"""Company registry: establishments, contact lists, wide profiles and registry checks.

The registry publishes establishments as headerless Latin-1 ``;`` files of 30
string columns in a fixed order.  The full tax id (CNPJ) is root (8) + branch
(4) + check digits (2); dates are ``yyyyMMdd`` with ``00000000`` or ``0`` for
none.  Descriptions of codes (status, reason, country, legal nature, size,
town, activity) come from lookup tables joined on the codes.

Scale notes: code lookups are small and adaptive execution broadcasts them
once their measured size is under the broadcast threshold; the company and
tax-regime tables grow with the registry and are joined by sort-merge on the
root.  Counts of distinct establishments are hash aggregates on the id.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicdata import runtime
from civicdata.functions.columns import clean_legal_name, cnpj_check_digits, cnpj_full, compact_date, parse_number
from civicdata.operators.components import connected_components
from civicdata.sources.sinks import replace_table

# The 30 columns of the registry's establishment files, in file order.
ESTABLISHMENT_COLUMNS = [
    "CNPJ_BASICO", "CNPJ_ORDEM", "CNPJ_DV", "MATRIZ_FILIAL", "NOME_FANTASIA", "SITUACAO_CADASTRAL",
    "DATA_SITUACAO_CADASTRAL", "MOTIVO_SITUACAO", "NOME_CIDADE_EXT", "PAIS", "Data_Inicio_Atividade",
    "CNAE_PRINCIPAL", "CNAE_SECUNDARIA", "TIPO_LOGRADOURO", "LOGRADOURO", "NUM", "COMPLEMENTO", "BAIRRO", "CEP",
    "UF", "MUNICIPIO", "DDD1", "TEL1", "DDD2", "TEL2", "DDD_FAX", "TEL_FAX", "E_MAIL", "SITUACAO_ESPECIAL",
    "DATA_SIT_ESPECIAL",
]
ESTABLISHMENT_DATES = ["DATA_SITUACAO_CADASTRAL", "Data_Inicio_Atividade", "DATA_SIT_ESPECIAL"]
ACTIVITY_REPORT_COLUMNS = ["CodigoContribuinte", "NomeContribuinte", "AtividadePrimaria", "AtividadesSecundarias"]
ACTIVE = "02"


def establishments(raw: DataFrame) -> DataFrame:
    """The 30 columns with three dates parsed, then the full tax id ``CNPJ_COMPLETO``."""
    df = raw.withColumns({c: compact_date(F.col(c)) for c in ESTABLISHMENT_DATES})
    return df.select(*ESTABLISHMENT_COLUMNS, cnpj_full().alias("CNPJ_COMPLETO"))


def _with_id(est: DataFrame) -> DataFrame:
    return est if "CNPJ_COMPLETO" in est.columns else est.withColumn("CNPJ_COMPLETO", cnpj_full())


def contact_list(est: DataFrame, companies: DataFrame, activities: DataFrame, town: str,
                 statuses: Sequence[str] = ("02", "04"), activity_prefix: str = "47") -> DataFrame:
    """Contact list of establishments in one town with a status in ``statuses``, a main activity
    starting with ``activity_prefix`` and an e-mail.

    The activity filter is on the activity lookup, so an activity missing from
    ``activities`` is excluded.  Columns: ``CNPJ_COMPLETO, razao_social,
    telefone, email, CNAE, DESCRICAO_CNAE``.
    """
    e = _with_id(est).filter((F.col("MUNICIPIO") == F.lit(town)) & F.col("SITUACAO_CADASTRAL").isin(*statuses)
                             & (F.trim("E_MAIL") != ""))
    comp = companies.select(F.col("cnpj_basico").alias("CNPJ_BASICO"), "RAZAO_SOCIAL")
    acts = activities.select(F.col("cnae").alias("CNAE_PRINCIPAL"), F.col("cnae").alias("CNAE"), "descricao")
    j = e.join(comp, "CNPJ_BASICO", "left").join(acts, "CNAE_PRINCIPAL", "left")
    return (j.filter(F.col("CNAE").startswith(activity_prefix))
            .select("CNPJ_COMPLETO", clean_legal_name("RAZAO_SOCIAL").alias("razao_social"),
                    F.concat("DDD1", "TEL1").alias("telefone"), F.lower("E_MAIL").alias("email"), "CNAE",
                    F.upper("descricao").alias("DESCRICAO_CNAE")))


def company_profiles(est: DataFrame, lookups: Mapping[str, DataFrame], opened_since: dt.date | None = None) -> DataFrame:
    """Wide establishment profiles with decoded codes, full address, share capital and tax-regime dates.

    ``lookups`` names the company table (``empresa``), the tax-regime table
    (``simples_nacional``) and the code tables ``d_situacao_cadastral``,
    ``d_motivo``, ``d_pais``, ``d_natjuridica``, ``d_qualifsocio``,
    ``d_porte``, ``d_municipio`` and ``d_cnae``.  Rows opened before
    ``opened_since`` are left out.
    """
    e = _with_id(est)
    if "Data_Inicio_Atividade" in e.columns and dict(e.dtypes)["Data_Inicio_Atividade"] == "string":
        e = e.withColumns({c: compact_date(F.col(c)) for c in ESTABLISHMENT_DATES})
    if opened_since is not None:
        e = e.filter(F.col("Data_Inicio_Atividade") >= F.lit(opened_since))
    comp = lookups["empresa"].withColumnRenamed("cnpj_basico", "CNPJ_BASICO")
    simples = lookups["simples_nacional"].withColumnRenamed("cnpj_basico", "CNPJ_BASICO")
    j = e.join(comp, "CNPJ_BASICO", "left").join(simples, "CNPJ_BASICO", "left")

    def decode(df, table, key_col, code_col, out):
        lk = lookups[table]
        desc = [c for c in lk.columns if c != key_col][0]
        lk = lk.select(F.col(key_col).alias(f"_k_{out}"), F.col(desc).alias(out))
        return df.join(lk, df[code_col] == lk[f"_k_{out}"], "left").drop(f"_k_{out}")

    j = decode(j, "d_situacao_cadastral", "id_situacao", "SITUACAO_CADASTRAL", "DESCRICAO_SITUACAO")
    j = decode(j, "d_motivo", "id_motivo", "MOTIVO_SITUACAO", "DESC_MOTIVO")
    j = decode(j, "d_pais", "id", "PAIS", "DESC_PAIS")
    j = decode(j, "d_natjuridica", "id", "COD_NATUREZA_JUR", "DESC_NATUREZA_JURIDICA")
    j = decode(j, "d_qualifsocio", "id", "QUALIFICACAO_RESPONSAVEL", "DESC_RESPONSAVEL")
    j = decode(j, "d_porte", "id_porte", "COD_PORTE_EMPRESA", "DESC_PORTE")
    j = decode(j, "d_municipio", "id", "MUNICIPIO", "DESC_MUNICIPIO")
    j = decode(j, "d_cnae", "id", "CNAE_PRINCIPAL", "DESC_CNAE")
    address = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in
                                 ["TIPO_LOGRADOURO", "LOGRADOURO", "NUM", "COMPLEMENTO", "BAIRRO", "CEP", "UF",
                                  "MUNICIPIO"]])
    return j.select(
        "CNPJ_COMPLETO", clean_legal_name("RAZAO_SOCIAL").alias("RAZAO_SOCIAL"),
        F.upper("NOME_FANTASIA").alias("NOME_FANTASIA"), "MATRIZ_FILIAL",
        "SITUACAO_CADASTRAL", F.upper("DESCRICAO_SITUACAO").alias("DESCRICAO_SITUACAO"), "DATA_SITUACAO_CADASTRAL",
        "MOTIVO_SITUACAO", F.upper("DESC_MOTIVO").alias("DESC_MOTIVO"),
        F.upper("PAIS").alias("PAIS"), F.upper("DESC_PAIS").alias("DESC_PAIS"),
        F.col("Data_Inicio_Atividade").alias("DATA_INICIO_ATIVIDADE"), "CNAE_PRINCIPAL",
        F.upper("DESC_CNAE").alias("DESC_CNAE"), "CNAE_SECUNDARIA",
        address.alias("ENDERECO_COMPLETO"), F.upper("UF").alias("UF"), "MUNICIPIO",
        F.upper("DESC_MUNICIPIO").alias("DESC_MUNICIPIO"),
        F.concat("DDD1", "TEL1").alias("TELEFONE1"), F.concat("DDD2", "TEL2").alias("TELEFONE2"),
        F.lower("E_MAIL").alias("EMAIL"),
        "COD_NATUREZA_JUR", F.upper("DESC_NATUREZA_JURIDICA").alias("DESC_NATUREZA_JURIDICA"),
        "QUALIFICACAO_RESPONSAVEL", F.upper("DESC_RESPONSAVEL").alias("DESC_RESPONSAVEL"),
        parse_number(F.col("CAPITAL_SOCIAL"), decimal=",").alias("CAPITAL_SOCIAL"),
        "COD_PORTE_EMPRESA", F.upper("DESC_PORTE").alias("DESC_PORTE"),
        F.upper("OPCAO_PELO_SIMPLES").alias("OPCAO_PELO_SIMPLES"),
        compact_date("DATA_OPCAO_SIMPLES").alias("DATA_OPCAO_SIMPLES"),
        compact_date("DATA_EXCLUSAO_DO_SIMPLES").alias("DATA_EXCLUSAO_DO_SIMPLES"),
        F.upper("OPCAO_PELO_MEI").alias("OPCAO_PELO_MEI"),
        compact_date("DATA_OPCAO_MEI").alias("DATA_OPCAO_MEI"),
        compact_date("DATA_EXCLUSAO_DO_MEI").alias("DATA_EXCLUSAO_DO_MEI"),
    )


def check_digit_errors(est: DataFrame) -> DataFrame:
    """Distinct tax ids whose check digits are wrong or whose root or branch is not all digits."""
    e = _with_id(est).select("CNPJ_COMPLETO", "CNPJ_BASICO", "CNPJ_ORDEM", "CNPJ_DV").distinct()
    expected = cnpj_check_digits(F.substring("CNPJ_COMPLETO", 1, 12))
    bad = (~F.col("CNPJ_BASICO").rlike(r"^[0-9]{8}$") | ~F.col("CNPJ_ORDEM").rlike(r"^[0-9]{4}$")
           | ~expected.eqNullSafe(F.col("CNPJ_DV")))
    return e.filter(bad).select("CNPJ_COMPLETO", "CNPJ_DV", expected.alias("dv_esperado"))


def active_by_municipality_activity(est: DataFrame) -> DataFrame:
    """Active establishments per town and activity division (first two digits of the main activity)."""
    e = _with_id(est).filter(F.col("SITUACAO_CADASTRAL") == ACTIVE)
    return (e.groupBy("MUNICIPIO", F.substring("CNAE_PRINCIPAL", 1, 2).alias("divisao_cnae"))
            .agg(F.count_distinct("CNPJ_COMPLETO").alias("estabelecimentos")))


def openings_by_month(est: DataFrame) -> DataFrame:
    """New establishments per state and month of activity start."""
    start = compact_date("Data_Inicio_Atividade") if dict(est.dtypes)["Data_Inicio_Atividade"] == "string" \
        else F.col("Data_Inicio_Atividade")
    e = _with_id(est).withColumn("_start", start).filter(F.col("_start").isNotNull())
    return (e.groupBy("UF", F.date_format("_start", "yyyy-MM").alias("mes"))
            .agg(F.count_distinct("CNPJ_COMPLETO").alias("aberturas")))


def contact_memberships(est: DataFrame) -> DataFrame:
    """``(CNPJ_COMPLETO, key)``: each establishment's normalised e-mail and phone as link keys."""
    e = _with_id(est).filter(F.col("CNPJ_COMPLETO").isNotNull())
    email = F.lower(F.trim("E_MAIL"))
    ddd, tel = F.trim("DDD1"), F.trim("TEL1")
    by_mail = e.select("CNPJ_COMPLETO", F.concat(F.lit("email:"), email).alias("key")) \
        .filter(email.isNotNull() & (email != ""))
    by_phone = e.select("CNPJ_COMPLETO", F.concat(F.lit("phone:"), ddd, tel).alias("key")) \
        .filter(ddd.isNotNull() & (ddd != "") & tel.isNotNull() & (tel != ""))
    return by_mail.unionByName(by_phone)


def contact_clusters(spark: SparkSession, est: DataFrame) -> DataFrame:
    """Establishments linked through shared e-mails or phones, grouped transitively.

    One row per establishment with at least one link: ``grupo`` is the least
    tax id of its group and ``tamanho`` the number of establishments in it.
    """
    comp = connected_components(spark, contact_memberships(est), node="CNPJ_COMPLETO", key="key")
    # Stored, so that a group with a large share of all establishments is split in the join.
    sizes = runtime.cut_lineage(comp.groupBy("component").agg(F.count(F.lit(1)).alias("tamanho")), spark, "contacts/sizes")
    return (comp.join(sizes, "component").filter(F.col("tamanho") > 1)
            .select("CNPJ_COMPLETO", F.col("component").alias("grupo"), "tamanho"))


def registry_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Establishments that are in one of two registry snapshots only, or whose status differs between them.

    The status is null on the side that lacks the establishment.  Repeated rows
    count once; of rows that disagree within a snapshot the smallest status is taken.
    """
    key = F.concat("CNPJ_BASICO", "CNPJ_ORDEM", "CNPJ_DV").alias("CNPJ_COMPLETO")
    old, new = (df.groupBy(key).agg(F.min("SITUACAO_CADASTRAL").alias(status), F.lit(True).alias(side))
                for df, status, side in ((before, "situacao_anterior", "_before"), (now, "situacao_atual", "_now")))
    both = old.join(new, "CNPJ_COMPLETO", "full_outer")
    same = F.col("_before").eqNullSafe(F.col("_now")) & F.col("situacao_anterior").eqNullSafe(F.col("situacao_atual"))
    return both.filter(~same).drop("_before", "_now")


# --------------------------------------------------------------------------
# Jobs over a folder of tables
# --------------------------------------------------------------------------

def _est(spark: SparkSession, root: str) -> DataFrame:
    return runtime.load(spark, root, "estabelecimento_rfb")


def registry_check_digit_validation_job(spark: SparkSession, root: str) -> DataFrame:
    return check_digit_errors(_est(spark, root))


def registry_active_by_municipality_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return active_by_municipality_activity(_est(spark, root))


def registry_openings_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return openings_by_month(_est(spark, root))


def establishment_contact_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    return contact_clusters(spark, _est(spark, root))
