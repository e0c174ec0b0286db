"""Elections: polling places, voter profiles, ballot results per section, candidates and photos.

The electoral court publishes Latin-1 ``;`` files whose headers vary between
releases; loaders keep the allow-listed columns by trimmed, lower-cased header
name.  Keys concatenate codes without a separator, the established key format
(zone 1 section 23 collides with zone 12 section 3; ``compose_key`` takes a
separator for new tables).  Candidate names are folded to ASCII keys (NFKD,
letters and digits only) so that spelling variants meet in one key.

Scale notes: the vote reports first take one row per vote record (the
promised copies are whole-row repeats, so a projection plus ``distinct`` is
exact), then aggregate with map-side combining.  Section-level counts that
repeat on every row of a section are reduced per section before summing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicdata import runtime
from civicdata.functions.columns import (
    ascii_key, asset_url, compose_key, integer_or_null, nullable_int, override, parse_date, parse_time, strip_zeros,
)
from civicdata.operators.frames import first_per_key
from civicdata.sources.delimited import read_delimited
from civicdata.sources.lake import file_manifest
from civicdata.sources.sinks import append_table

# Allow-listed columns of the published polling-place files.
POLLING_PLACE_COLUMNS = [
    "dt_geracao", "hh_geracao", "aa_eleicao", "dt_eleicao", "ds_eleicao", "nr_turno", "sg_uf", "cd_municipio",
    "nm_municipio", "nr_zona", "nr_secao", "cd_tipo_secao_agregada", "ds_tipo_secao_agregada", "nr_secao_principal",
    "nr_local_votacao", "nm_local_votacao", "cd_tipo_local", "ds_tipo_local", "ds_endereco", "nm_bairro", "nr_cep",
    "nr_telefone_local", "nr_latitude", "nr_longitude", "cd_situ_local_votacao", "ds_situ_local_votacao",
    "cd_situ_zona", "ds_situ_zona", "cd_situ_secao", "ds_situ_secao", "cd_situ_localidade", "ds_situ_localidade",
    "cd_situ_secao_acessibilidade", "ds_situ_secao_acessibilidade", "qt_eleitor_secao",
    "qt_eleitor_eleicao_federal", "qt_eleitor_eleicao_estadual", "qt_eleitor_eleicao_municipal",
    "nr_local_votacao_original", "nm_local_votacao_original", "ds_endereco_locvt_original",
]
POLLING_PLACE_COUNTS = ["qt_eleitor_secao", "qt_eleitor_eleicao_federal", "qt_eleitor_eleicao_estadual",
                        "qt_eleitor_eleicao_municipal"]

# Allow-listed columns of the published voter-profile files.
PROFILE_COLUMNS = [
    "dt_geracao", "hh_geracao", "ano_eleicao", "sg_uf", "cd_municipio", "nm_municipio", "nr_zona", "nr_secao",
    "nr_local_votacao", "nm_local_votacao", "cd_genero", "ds_genero", "cd_estado_civil", "ds_estado_civil",
    "cd_faixa_etaria", "ds_faixa_etaria", "cd_grau_escolaridade", "ds_grau_escolaridade", "cd_raca_cor",
    "ds_raca_cor", "cd_identidade_genero", "ds_identidade_genero", "cd_quilombola", "ds_quilombola",
    "cd_interprete_libras", "ds_interprete_libras", "tp_obrigatoriedade_voto", "qt_eleitores_perfil",
    "qt_eleitores_biometria", "qt_eleitores_deficiencia", "qt_eleitores_inc_nm_social",
]
PROFILE_COUNTS = ["qt_eleitores_perfil", "qt_eleitores_biometria", "qt_eleitores_deficiencia",
                  "qt_eleitores_inc_nm_social"]

# Allow-listed columns of the published ballot-result files.
RESULT_COLUMNS = [
    "dt_geracao", "hh_geracao", "ano_eleicao", "cd_tipo_eleicao", "nm_tipo_eleicao", "cd_pleito", "dt_pleito",
    "nr_turno", "cd_eleicao", "ds_eleicao", "sg_uf", "cd_municipio", "nm_municipio", "nr_zona", "nr_secao",
    "nr_local_votacao", "cd_cargo_pergunta", "ds_cargo_pergunta", "nr_partido", "sg_partido", "nm_partido",
    "dt_bu_recebido", "qt_aptos", "qt_comparecimento", "qt_abstencoes", "cd_tipo_urna", "ds_tipo_urna",
    "cd_tipo_votavel", "ds_tipo_votavel", "nr_votavel", "nm_votavel", "qt_votos", "nr_urna_efetivada",
    "cd_carga_1_urna_efetivada", "cd_carga_2_urna_efetivada", "cd_flashcard_urna_efetivada",
    "dt_carga_urna_efetivada", "ds_cargo_pergunta_secao", "ds_agregadas", "dt_abertura", "dt_encerramento",
    "qt_eleitores_biometria_nh", "dt_emissao_bu", "nr_junta_apuradora", "nr_turma_apuradora",
]
RESULT_COUNTS = ["qt_aptos", "qt_comparecimento", "qt_abstencoes", "qt_votos", "nr_junta_apuradora",
                 "nr_turma_apuradora"]
RESULT_DATES = ["dt_geracao", "dt_pleito"]
RESULT_DATETIMES = ["dt_bu_recebido", "dt_carga_urna_efetivada", "dt_abertura", "dt_encerramento", "dt_emissao_bu"]

# Allow-listed columns of the published candidate files.
CANDIDATE_COLUMNS = [
    "dt_geracao", "hh_geracao", "ano_eleicao", "cd_tipo_eleicao", "nm_tipo_eleicao", "nr_turno", "cd_eleicao",
    "ds_eleicao", "dt_eleicao", "tp_abrangencia", "sg_uf", "sg_ue", "nm_ue", "cd_cargo", "ds_cargo",
    "sq_candidato", "nr_candidato", "nm_candidato", "nm_urna_candidato", "nm_social_candidato",
    "nr_cpf_candidato", "ds_email", "cd_situacao_candidatura", "ds_situacao_candidatura", "tp_agremiacao",
    "nr_partido", "sg_partido", "nm_partido", "nr_federacao", "nm_federacao", "sg_federacao",
    "ds_composicao_federacao", "sq_coligacao", "nm_coligacao", "ds_composicao_coligacao", "sg_uf_nascimento",
    "dt_nascimento", "nr_titulo_eleitoral_candidato", "cd_genero", "ds_genero", "cd_grau_instrucao",
    "ds_grau_instrucao", "cd_estado_civil", "ds_estado_civil", "cd_cor_raca", "ds_cor_raca", "cd_ocupacao",
    "ds_ocupacao", "cd_sit_tot_turno", "ds_sit_tot_turno",
]
# State-wide candidates get this unit code, so they meet the results of the state capital.
UNIT_OVERRIDES = {"RORAIMA": "3018"}
# Photo file names carry a doubled state prefix and a suffix that the public addresses do not.
PHOTO_NAME_FIXES = (("FRR", "RR"), ("_div", ""))
PHOTO_EXTENSIONS = ("png", "jpg", "jpeg")

VOTE_RECORD = ["cd_eleicao", "cd_municipio", "nr_zona", "nr_secao", "cd_cargo_pergunta", "nr_votavel"]
NOMINAL = "1"
# Ballot numbers of blank and null votes.
BLANK_AND_NULL = ("95", "96")


def read_election_files(spark: SparkSession, path: str, columns: Sequence[str], glob: str = "*.csv") -> DataFrame:
    """Latin-1 ``;`` files, each by its own header, keeping allow-listed columns (trimmed, lower-cased)."""
    return read_delimited(spark, path, sep=";", encoding="ISO-8859-1", glob=glob, columns=columns,
                          normalize="trim_lower")


def _present(df: DataFrame, cols: Sequence[str]) -> list[str]:
    return [c for c in cols if c in df.columns]


# --------------------------------------------------------------------------
# Loaders
# --------------------------------------------------------------------------

def polling_places(raw: DataFrame, by_round: bool = True) -> DataFrame:
    """Polling places per section: strict counts, dates, time, zero-stripped year and keys.

    ``id_zona_secao_municipio`` is year + round + zone + section + municipality
    (``by_round=False``: without the round); ``id_perfil`` is always the
    round-less key, which is what voter profiles carry.  The municipality is
    zero-stripped in both keys.
    """
    spec = {c: nullable_int(F.col(c), strict=True) for c in _present(raw, POLLING_PLACE_COUNTS)}
    spec.update({c: parse_date(F.col(c)) for c in _present(raw, ["dt_geracao", "dt_eleicao"])})
    if "hh_geracao" in raw.columns:
        spec["hh_geracao"] = parse_time(F.col("hh_geracao"))
    spec["aa_eleicao"] = strip_zeros(F.col("aa_eleicao"))
    df = raw.withColumns(spec)
    town = strip_zeros(F.col("cd_municipio"))
    key = [F.col("aa_eleicao"), F.col("nr_turno")] if by_round else [F.col("aa_eleicao")]
    return df.withColumns({
        "id_zona_secao_municipio": compose_key(*key, "nr_zona", "nr_secao", town),
        "id_perfil": compose_key("aa_eleicao", "nr_zona", "nr_secao", town),
    })


def voter_profiles(raw: DataFrame) -> DataFrame:
    """Voter profiles per section: strict counts, date, time, and the section key as profile key."""
    spec = {c: nullable_int(F.col(c), strict=True) for c in _present(raw, PROFILE_COUNTS)}
    if "dt_geracao" in raw.columns:
        spec["dt_geracao"] = parse_date(F.col("dt_geracao"))
    if "hh_geracao" in raw.columns:
        spec["hh_geracao"] = parse_time(F.col("hh_geracao"))
    key = compose_key("ano_eleicao", "nr_zona", "nr_secao", "cd_municipio")
    return raw.withColumns(spec).withColumns({"id_zona_secao_municipio": key, "id_perfil": key})


def results(raw: DataFrame) -> DataFrame:
    """Ballot results per section: lenient integer counts, dates, ASCII candidate names and keys.

    Counts are integer text to long (anything else null); ``dt_geracao`` and
    ``dt_pleito`` are ``dd/MM/yyyy`` dates, the other ``dt_*`` are date-times
    cut to their date.  ``hh_geracao`` stays text.
    """
    spec = {c: integer_or_null(F.col(c)) for c in _present(raw, RESULT_COUNTS)}
    spec.update({c: parse_date(F.col(c)) for c in _present(raw, RESULT_DATES)})
    spec.update({c: parse_date(F.col(c), with_time=True) for c in _present(raw, RESULT_DATETIMES)})
    df = raw.withColumns(spec).withColumn("nm_candidato", ascii_key("nm_votavel"))
    return df.select(
        *raw.columns,
        compose_key("ano_eleicao", "nr_turno", "nr_zona", "nr_secao", "cd_municipio").alias("id_zona_secao_municipio"),
        "nm_candidato",
        compose_key("ano_eleicao", "nr_turno", "cd_cargo_pergunta", "cd_municipio", "nr_votavel",
                    "nm_candidato").alias("id_candidato"),
        compose_key("ano_eleicao", "nr_zona", "nr_secao", "cd_municipio").alias("id_perfil"),
    )


def photo_index(manifest: DataFrame, base_url: str,
                replacements: Sequence[tuple[str, str]] = PHOTO_NAME_FIXES) -> DataFrame:
    """Candidate photos (png, jpg, jpeg): file name, public address and the candidate id in the name.

    The id is characters 4 to 15 of the file name (after the ``F`` and the
    two-letter state).
    """
    pattern = r"(?i)\.(" + "|".join(PHOTO_EXTENSIONS) + r")$"
    photos = manifest.filter(F.col("file_name").rlike(pattern))
    return photos.select(F.col("file_name").alias("Nome_Foto"),
                         asset_url(F.col("file_name"), base_url, replacements).alias("URL_Foto"),
                         F.substring("file_name", 4, 12).alias("idCandidatos"))


def candidates(raw: DataFrame, photos: DataFrame | None = None,
               unit_overrides: Mapping[str, str] = UNIT_OVERRIDES, within: Sequence[str] = ()) -> DataFrame:
    """One state's candidates, strings throughout, one row per candidate id.

    ``sg_ue`` is zero-stripped and overridden by unit name; ``nm_candidato``
    becomes the ASCII key of the ballot name; ``id_candidato`` = year + round +
    office + unit + ballot number + that key.  Photos are left-joined on the
    sequence number and the first row per id is kept (by photo name, then the
    other columns); rows with a null id are all kept.  With ``within`` the first
    row is kept for each id and value of these columns, such as the file's name.
    """
    unit = strip_zeros(F.col("sg_ue"))
    for name, code in unit_overrides.items():
        unit = override(unit, F.col("nm_ue") == F.lit(name), code)
    df = raw.withColumns({"sg_ue": unit, "nm_candidato": ascii_key("nm_urna_candidato")})
    df = df.withColumn("id_candidato", compose_key("ano_eleicao", "nr_turno", "cd_cargo", "sg_ue", "nr_candidato",
                                                   "nm_candidato"))
    if photos is not None:
        df = df.join(photos.withColumnRenamed("idCandidatos", "sq_candidato"), "sq_candidato", "left")
    keyed = df.filter(F.col("id_candidato").isNotNull())
    order = (["Nome_Foto", "URL_Foto"] if photos is not None else []) + \
        [c for c in df.columns if c not in ("id_candidato", "Nome_Foto", "URL_Foto", *within)]
    first = first_per_key(keyed, [*within, "id_candidato"], order)
    return first.unionByName(df.filter(F.col("id_candidato").isNull()))


def load_election_table(spark: SparkSession, path: str, kind: str, table: str, table_path: str | None = None,
                        **options) -> DataFrame:
    """Read one kind of election file (``places``, ``profiles`` or ``results``), clean it and append it.

    The text is parsed once: the cleaned rows are written to the checkpoint
    folder and both the append and the returned rows read that copy.
    """
    columns, transform = {
        "places": (POLLING_PLACE_COLUMNS, polling_places),
        "profiles": (PROFILE_COLUMNS, voter_profiles),
        "results": (RESULT_COLUMNS, results),
    }[kind]
    cleaned = runtime.cut_lineage(transform(read_election_files(spark, path, columns), **options), spark,
                                  f"election_{kind}")
    append_table(cleaned, table, table_path)
    return cleaned


def load_candidates(spark: SparkSession, path: str, photos_path: str | None, base_url: str,
                    table: str = "dcandidato", table_path: str | None = None, glob: str = "*.csv") -> DataFrame:
    """Load one state's candidate files under ``path``, join their photos and append to ``table``."""
    raw = read_election_files(spark, path, CANDIDATE_COLUMNS, glob=glob)
    photos = photo_index(file_manifest(spark, photos_path), base_url) if photos_path else None
    cleaned = runtime.cut_lineage(candidates(raw, photos), spark, "election_candidates")
    append_table(cleaned, table, table_path)
    return cleaned


# --------------------------------------------------------------------------
# Reports on the results table
# --------------------------------------------------------------------------

def vote_records(res: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per vote record (election, town, zone, section, office, ballot number).

    Rows equal in those keys are exact copies, so projecting the needed
    columns (keys included) and removing duplicates is exact.
    """
    return res.select(*dict.fromkeys([*VOTE_RECORD, *columns])).distinct()


def votes_by_candidate(res: DataFrame) -> DataFrame:
    """Nominal votes per candidate (ballot number and ASCII name), office, round and town."""
    v = vote_records(res.filter(F.col("cd_tipo_votavel") == NOMINAL),
                     ["ano_eleicao", "nr_turno", "nm_votavel", "qt_votos"])
    return (v.groupBy("ano_eleicao", "nr_turno", "cd_cargo_pergunta", "cd_municipio", "nr_votavel",
                      ascii_key("nm_votavel").alias("nm_candidato"))
            .agg(F.sum(integer_or_null("qt_votos")).alias("qt_votos")))


def most_voted_by_municipality(res: DataFrame) -> DataFrame:
    """The most voted nominal candidate per office, round and town; ties to the smallest number, then name."""
    totals = votes_by_candidate(res)
    w = Window.partitionBy("ano_eleicao", "nr_turno", "cd_cargo_pergunta", "cd_municipio").orderBy(
        F.col("qt_votos").desc_nulls_last(), F.col("nr_votavel").asc_nulls_last(),
        F.col("nm_candidato").asc_nulls_last())
    return totals.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def party_votes_by_municipality(res: DataFrame) -> DataFrame:
    """Nominal votes per party, office, round and town."""
    v = vote_records(res.filter(F.col("cd_tipo_votavel") == NOMINAL),
                     ["ano_eleicao", "nr_turno", "nr_partido", "sg_partido", "qt_votos"])
    return (v.groupBy("ano_eleicao", "nr_turno", "cd_cargo_pergunta", "cd_municipio", "nr_partido")
            .agg(F.min("sg_partido").alias("sg_partido"), F.sum(integer_or_null("qt_votos")).alias("qt_votos")))


def turnout_by_municipality(res: DataFrame) -> DataFrame:
    """Electorate, attendance and turnout per town, year and round, each section once."""
    per_section = (res.groupBy("ano_eleicao", "nr_turno", "cd_municipio", "nr_zona", "nr_secao")
                   .agg(F.max(integer_or_null("qt_aptos")).alias("aptos"),
                        F.max(integer_or_null("qt_comparecimento")).alias("comp")))
    agg = (per_section.groupBy("ano_eleicao", "nr_turno", "cd_municipio")
           .agg(F.count(F.lit(1)).alias("secoes"), F.sum("aptos").alias("qt_aptos"),
                F.sum("comp").alias("qt_comparecimento")))
    pct = F.when(F.col("qt_aptos") != 0, F.col("qt_comparecimento") / F.col("qt_aptos"))
    return agg.withColumn("comparecimento_pct", pct)


def section_vote_consistency(res: DataFrame) -> DataFrame:
    """Votes per section and office against the section's attendance, with the difference."""
    v = vote_records(res, ["qt_votos", "qt_comparecimento"])
    agg = (v.groupBy("cd_eleicao", "cd_municipio", "nr_zona", "nr_secao", "cd_cargo_pergunta")
           .agg(F.sum(integer_or_null("qt_votos")).alias("votos"),
                F.max(integer_or_null("qt_comparecimento")).alias("comparecimento")))
    return agg.withColumn("diferenca", F.col("votos") - F.col("comparecimento"))


def candidate_section_share(res: DataFrame) -> DataFrame:
    """Each candidate's share of the valid votes per polling section, ranked by its distance from the town's share.

    Every candidate of a town and office meets every section that voted there,
    also where it got no vote.  The grid is a join on town and office; votes are
    counted on both sides first, so repeated reports add nothing to it.
    """
    race, section = ["cd_eleicao", "cd_cargo_pergunta", "cd_municipio"], ["nr_zona", "nr_secao"]
    votes = runtime.cut_lineage(
        vote_records(res, ["cd_tipo_votavel", "qt_votos"]).groupBy(*race, *section, "nr_votavel").agg(
            F.max(F.coalesce(integer_or_null("qt_votos"), F.lit(0))).alias("votos"),
            F.max(F.col("cd_tipo_votavel") == NOMINAL).alias("nominal")), res.sparkSession, "elections/votes")
    valid = F.when(~F.col("nr_votavel").isin(*BLANK_AND_NULL), F.col("votos"))
    none = F.lit(0).cast("long")
    sections = votes.groupBy(*race, *section).agg(F.coalesce(F.sum(valid), none).alias("validos"))
    running = votes.filter(~F.col("nr_votavel").isin(*BLANK_AND_NULL)).groupBy(*race, "nr_votavel").agg(
        F.sum("votos").alias("total"), F.max("nominal").alias("nominal"))
    town = running.groupBy(*race).agg(F.sum("total").alias("town_total"))
    running = running.filter("nominal").join(town, race).select(
        *race, "nr_votavel", share("total", "town_total").alias("participacao_municipio"))
    sections, running = (runtime.cut_lineage(df, res.sparkSession, "elections/grid") for df in (sections, running))
    grid = sections.join(running, race).join(votes.select(*race, *section, "nr_votavel", "votos"),
                                             [*race, *section, "nr_votavel"], "left")
    own = share("votos", "validos")
    grid = grid.withColumn("votos", F.coalesce("votos", none)).withColumn("participacao", own).withColumn(
        "desvio", F.round(F.col("participacao") - F.col("participacao_municipio"), 9))
    farthest = Window.partitionBy(*race, "nr_votavel").orderBy(F.abs("desvio").desc_nulls_last(), *section)
    return grid.select(*race, "nr_votavel", *section, "votos", "validos", "participacao", "participacao_municipio",
                       "desvio", F.row_number().over(farthest).alias("posicao"))


def runoff_gain(res: DataFrame) -> DataFrame:
    """Votes that each runoff candidate gained between the rounds, per town, against those set free by eliminated ones.

    Blank and null votes are left out.  Totals of a town run over one row per
    candidate, so they are small whatever the number of sections.
    """
    race = ["ano_eleicao", "cd_cargo_pergunta", "cd_municipio"]
    votes = vote_records(res.filter(~F.col("nr_votavel").isin(*BLANK_AND_NULL)), ["ano_eleicao", "nr_turno", "qt_votos"])
    second, count = F.col("nr_turno") == "2", integer_or_null("qt_votos")
    in_round = lambda number: F.coalesce(F.sum(F.when(F.col("nr_turno") == number, count)), F.lit(0))
    found = votes.groupBy(*race, "nr_votavel").agg(
        in_round("1").alias("votos_1"), in_round("2").alias("votos_2"), F.count_if(second).alias("runs"))
    town = Window.partitionBy(*race)
    free = F.sum(F.when(F.col("runs") == 0, F.col("votos_1")).otherwise(0)).over(town)
    found = found.select("*", F.sum("votos_1").over(town).alias("all_1"), F.sum("votos_2").over(town).alias("all_2"),
                         free.alias("liberados"))
    return found.filter("runs > 0").select(
        *race, "nr_votavel", "votos_1", "votos_2", (F.col("votos_2") - F.col("votos_1")).alias("ganho"),
        share("votos_1", "all_1").alias("participacao_1"), share("votos_2", "all_2").alias("participacao_2"), "liberados")


def share(part: str, whole: str) -> Column:
    """``part / whole``; null where there is nothing to share."""
    return F.when(F.col(whole) != 0, F.col(part) / F.col(whole))


def vote_total_columns() -> list[Column]:
    """Aggregates of running vote totals per state, office and ballot number."""
    return [F.sum(integer_or_null("qt_votos")).alias("qt_votos"),
            F.count_distinct("cd_municipio", "nr_zona", "nr_secao").alias("secoes")]


def live_vote_totals(res: DataFrame) -> DataFrame:
    """Vote totals per election, state, office and ballot number, each vote record once (batch form)."""
    v = vote_records(res, ["sg_uf", "qt_votos"])
    return v.groupBy("cd_eleicao", "sg_uf", "cd_cargo_pergunta", "nr_votavel").agg(*vote_total_columns())


# --------------------------------------------------------------------------
# Jobs over a folder of tables
# --------------------------------------------------------------------------

def _res(spark: SparkSession, root: str) -> DataFrame:
    return runtime.load(spark, root, "resultado_secao")


def votes_by_candidate_job(spark: SparkSession, root: str) -> DataFrame:
    return votes_by_candidate(_res(spark, root))


def most_voted_by_municipality_job(spark: SparkSession, root: str) -> DataFrame:
    return most_voted_by_municipality(_res(spark, root))


def party_votes_by_municipality_job(spark: SparkSession, root: str) -> DataFrame:
    return party_votes_by_municipality(_res(spark, root))


def turnout_by_municipality_job(spark: SparkSession, root: str) -> DataFrame:
    return turnout_by_municipality(_res(spark, root))


def section_vote_consistency_job(spark: SparkSession, root: str) -> DataFrame:
    return section_vote_consistency(_res(spark, root))


def candidate_section_share_job(spark: SparkSession, root: str) -> DataFrame:
    return candidate_section_share(_res(spark, root))


def runoff_gain_job(spark: SparkSession, root: str) -> DataFrame:
    return runoff_gain(_res(spark, root))
