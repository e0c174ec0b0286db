"""Cinema box office: daily sessions per room and film, rooms and film releases.

Landed files are ``;``-delimited UTF-8 text with every value a string.  The
cleaned box office keeps every landed row that names a room, parses the show
date and session time day-first, reads the audience as an integer (0 when
missing) and lower-cases the column names.  Reports that count sessions treat
rows equal in every column except the landed file name as one session, so
re-sent and repeated rows count once.

Scale notes: session de-duplication is a hash aggregate over the whole row,
which combines map-side; the per-state/per-film aggregates that follow shuffle
one partial row per key and task, so a film holding a large share of the rows
does not overload one task.  Top-k per state uses ``row_number() <= k``,
which Spark limits per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicdata import runtime
from civicdata.functions.columns import dayfirst_timestamp, digits_only, int_or_zero, label, parse_money
from civicdata.operators.frames import first_per_key, preview
from civicdata.sources.delimited import read_delimited
from civicdata.sources.sinks import append_table, publish_view, replace_table, write_delimited

# Columns of the landed daily box-office files, in their published order.
LANDED_COLUMNS = ["DATA_EXIBICAO", "SESSAO", "TITULO_ORIGINAL", "TITULO_BRASIL", "CPB_ROE", "AUDIO", "LEGENDADA",
                  "PAIS_OBRA", "REGISTRO_SALA", "NOME_SALA", "PUBLICO", "REGISTRO_GRUPO_EXIBIDOR",
                  "REGISTRO_EXIBIDOR", "REGISTRO_COMPLEXO", "MUNICIPIO_SALA_COMPLEXO", "UF_SALA_COMPLEXO",
                  "RAZAO_SOCIAL_EXIBIDORA", "CNPJ_EXIBIDORA"]
BOX_OFFICE_COLUMNS = ["data_exibicao", "titulo_filme", "sessao", *[c.lower() for c in LANDED_COLUMNS[2:]],
                      "nome_arquivo"]
SESSION_COLUMNS = [c for c in BOX_OFFICE_COLUMNS if c != "nome_arquivo"]
FILM_COLUMNS = ["cpb_roe", "titulo_filme", "titulo_original", "titulo_brasil", "pais_obra"]
NATIONAL_COUNTRY = "BRASIL"
# What landed files say of a subtitled session.
SUBTITLED = "SIM"

ROOM_DATE_COLUMNS = ["DATA_SITUACAO_SALA", "DATA_INICIO_FUNCIONAMENTO_SALA", "DATA_SITUACAO_COMPLEXO"]
ROOM_SEAT_COLUMNS = ["ASSENTOS_SALA", "ASSENTOS_CADEIRANTES", "ASSENTOS_MOBILIDADE_REDUZIDA",
                     "ASSENTOS_OBESIDADE", "ACESSO_ASSENTOS_COM_RAMPA"]


def _get(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


# --------------------------------------------------------------------------
# Cleaning and loading
# --------------------------------------------------------------------------

def box_office(raw: DataFrame, uf: str | None = None, source_column: str = "ARQUIVO") -> DataFrame:
    """Clean landed box-office rows.

    Rows without ``REGISTRO_SALA`` are dropped; ``uf`` keeps one state.
    ``titulo_filme`` (Brazilian title, else original) comes second and the
    landed file name, ``nome_arquivo``, last.  Show date and session are
    day-first timestamps without zone, ``publico`` an integer (0 when empty or
    not a number); every other value is copied unchanged.
    """
    df = raw.filter(F.col("REGISTRO_SALA").isNotNull())
    if uf is not None:
        df = df.filter(F.col("UF_SALA_COMPLEXO") == F.lit(uf))
    cols = {c.lower(): _get(df, c) for c in LANDED_COLUMNS}
    cols["data_exibicao"] = dayfirst_timestamp(cols["data_exibicao"])
    cols["sessao"] = dayfirst_timestamp(cols["sessao"])
    cols["publico"] = int_or_zero(cols["publico"])
    cols["titulo_filme"] = F.coalesce(_get(df, "TITULO_BRASIL"), _get(df, "TITULO_ORIGINAL"))
    cols["nome_arquivo"] = _get(df, source_column)
    return df.select(*[cols[c].alias(c) for c in BOX_OFFICE_COLUMNS])


def read_landed_box_office(spark: SparkSession, landing: str, glob: str = "*.csv") -> DataFrame:
    """Read landed box-office files, each by its own header, with the landed file name as ``ARQUIVO``.

    The name comes from an ``ARQUIVO=<name>`` folder when files are landed that
    way, else from the file itself.
    """
    return read_delimited(spark, landing, sep=";", encoding="UTF-8", glob=glob, source_column="ARQUIVO",
                          base_path=landing)


def load_box_office(spark: SparkSession, landing: str, table: str = "bilheteria", export: str | None = None,
                    uf: str | None = None, table_path: str | None = None) -> DataFrame:
    """Clean the landed files, append them to ``table`` (created if absent) and export ``;`` CSV.

    The landed text is parsed once: the cleaned rows are written to the
    checkpoint folder, and the append, the export and the returned rows all
    read that copy.
    """
    cleaned = runtime.cut_lineage(box_office(read_landed_box_office(spark, landing), uf), spark, "box_office_load")
    append_table(cleaned, table, table_path)
    if export:
        write_delimited(cleaned, export)
    return cleaned


def films(box: DataFrame) -> DataFrame:
    """Film table: one row per film code with a national or international label.

    The kept row is the smallest in (titulo_filme, titulo_original,
    titulo_brasil, pais_obra), nulls last, so it never depends on file order.
    """
    first = first_per_key(box.select(*FILM_COLUMNS), ["cpb_roe"], FILM_COLUMNS[1:])
    return first.withColumn("nacionalidade", label("pais_obra", NATIONAL_COUNTRY, "Brasileiro", "Internacional"))


def state_view(spark: SparkSession, box: DataFrame, uf: str = "RJ", name: str | None = None) -> DataFrame:
    """Publish the box office of one state as a named view (``cinema_<uf>``) and return it."""
    return publish_view(spark, name or f"cinema_{uf.lower()}", box.filter(F.col("uf_sala_complexo") == F.lit(uf)))


PREVIEW_ORDER = ["data_exibicao", "sessao", "registro_sala", "cpb_roe", "nome_arquivo"]


def box_office_preview(box: DataFrame, n: int = 500) -> DataFrame:
    """First ``n`` rows in a fixed order (show date, session, room, film, file, then every other column)."""
    order = PREVIEW_ORDER + [c for c in BOX_OFFICE_COLUMNS if c not in PREVIEW_ORDER]
    return preview(box, n, order)


def rooms(raw: DataFrame) -> DataFrame:
    """Rooms table: three day-first dates, five seat counts (0 when missing), names lower-cased."""
    spec = {c: dayfirst_timestamp(F.col(c)) for c in ROOM_DATE_COLUMNS if c in raw.columns}
    spec.update({c: int_or_zero(F.col(c)) for c in ROOM_SEAT_COLUMNS if c in raw.columns})
    df = raw.withColumns(spec)
    return df.toDF(*[c.lower() for c in df.columns])


def releases(raw: DataFrame) -> DataFrame:
    """Film releases: country recoded to NACIONAL / ESTRANGEIRO with a nationality label, parsed
    release date, audience (0 when missing) and revenue from ``R$ 1.234,56`` text.

    The nationality is derived from the original country, before recoding.
    """
    country = F.col("PAIS_OBRA")
    df = raw.withColumns({
        "PAIS_OBRA": label(country, NATIONAL_COUNTRY, "NACIONAL", "ESTRANGEIRO"),
        "nacionalidade": label(country, NATIONAL_COUNTRY, "Brasileiro", "Internacional"),
        "DATA_LANCAMENTO_OBRA": dayfirst_timestamp(F.col("DATA_LANCAMENTO_OBRA")),
        "PUBLICO_TOTAL": int_or_zero(F.col("PUBLICO_TOTAL")),
        "RENDA_TOTAL": parse_money(F.col("RENDA_TOTAL")),
    })
    return df.toDF(*[c.lower() for c in df.columns])


def _load_single(spark: SparkSession, path: str, transform, table: str, export: str | None,
                 table_path: str | None) -> DataFrame:
    df = transform(read_delimited(spark, path, sep=";", encoding="UTF-8", glob="*.csv"))
    replace_table(df, table, table_path)
    if export:
        write_delimited(df, export)
    return spark.table(table)


def load_rooms(spark: SparkSession, path: str, table: str = "salas", export: str | None = None,
               table_path: str | None = None) -> DataFrame:
    """Load the rooms file(s) into ``table`` (replaced) and export ``;`` CSV."""
    return _load_single(spark, path, rooms, table, export, table_path)


def load_releases(spark: SparkSession, path: str, table: str = "lancamentos", export: str | None = None,
                  table_path: str | None = None) -> DataFrame:
    """Load the releases file(s) into ``table`` (replaced) and export ``;`` CSV."""
    return _load_single(spark, path, releases, table, export, table_path)


def load_films(spark: SparkSession, box: DataFrame, table: str = "filmes", export: str | None = None,
               table_path: str | None = None) -> DataFrame:
    """Rebuild ``filmes`` from the whole cleaned box office and export ``;`` CSV."""
    df = films(box)
    replace_table(df, table, table_path)
    if export:
        write_delimited(df, export)
    return spark.table(table)


# --------------------------------------------------------------------------
# Reports
# --------------------------------------------------------------------------

def sessions(box: DataFrame) -> DataFrame:
    """Distinct sessions: cleaned rows equal in every column except ``nome_arquivo`` count once."""
    return box.select(*SESSION_COLUMNS).distinct()


def box_office_daily_by_state(box: DataFrame) -> DataFrame:
    """Sessions and audience per state and show date, each session once."""
    s = sessions(box).filter(F.col("data_exibicao").isNotNull())
    return (s.groupBy("uf_sala_complexo", F.to_date("data_exibicao").alias("data"))
            .agg(F.count(F.lit(1)).alias("sessoes"), F.sum("publico").alias("publico")))


def top_films_by_state(box: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` films with the largest audience per state; ties by film code."""
    totals = (sessions(box).filter(F.col("uf_sala_complexo").isNotNull())
              .groupBy("uf_sala_complexo", "cpb_roe").agg(F.sum("publico").alias("publico")))
    w = Window.partitionBy("uf_sala_complexo").orderBy(F.col("publico").desc(), F.col("cpb_roe").asc_nulls_last())
    return (totals.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("uf_sala_complexo", "rank", "cpb_roe", "publico"))


def _share(part: Column, total: Column) -> Column:
    return F.when(total != 0, part / total)


def national_share_by_month(box: DataFrame) -> DataFrame:
    """Monthly audience of national films against the total audience."""
    s = sessions(box).filter(F.col("data_exibicao").isNotNull())
    national = F.when(F.col("pais_obra") == F.lit(NATIONAL_COUNTRY), F.col("publico")).otherwise(F.lit(0))
    agg = (s.groupBy(F.date_format("data_exibicao", "yyyy-MM").alias("mes"))
           .agg(F.sum(national).alias("publico_nacional"), F.sum("publico").alias("publico_total")))
    return agg.withColumn("participacao", _share(F.col("publico_nacional"), F.col("publico_total")))


def exhibitor_share_by_year(box: DataFrame) -> DataFrame:
    """Audience and market share of each exhibitor per year of show date."""
    s = sessions(box).filter(F.col("data_exibicao").isNotNull())
    agg = (s.groupBy(F.date_format("data_exibicao", "yyyy").alias("ano"), "registro_exibidor")
           .agg(F.sum("publico").alias("publico")))
    totals = agg.groupBy("ano").agg(F.sum("publico").alias("_total"))
    return (agg.join(totals, "ano")
            .select("ano", "registro_exibidor", "publico", _share(F.col("publico"), F.col("_total")).alias("participacao")))


_FILE_DATE = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"


def late_reported_sessions(box: DataFrame) -> DataFrame:
    """Rows landed in a file dated after the show, with the delay in days; every occurrence kept."""
    file_date = F.try_to_date(F.nullif(F.regexp_extract("nome_arquivo", _FILE_DATE, 1), F.lit("")), "yyyy-MM-dd")
    show = F.to_date("data_exibicao")
    return (box.select(F.col("nome_arquivo").alias("arquivo"), show.alias("data_exibicao"), "cpb_roe",
                       "registro_sala", "publico", file_date.alias("_file"))
            .filter(F.col("data_exibicao") < F.col("_file"))
            .select("arquivo", "data_exibicao", "cpb_roe", "registro_sala", "publico",
                    F.datediff("_file", "data_exibicao").alias("atraso_dias")))


def duplicate_session_report(raw: DataFrame, source_column: str = "ARQUIVO") -> DataFrame:
    """Landed rows reported more than once (equal in every column but the file name).

    Null values group together; several groups may share room, session and film.
    """
    keys = [c for c in raw.columns if c != source_column]
    return (raw.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("copias"), F.count_distinct(source_column).alias("arquivos"))
            .filter(F.col("copias") > 1)
            .select("REGISTRO_SALA", "SESSAO", "CPB_ROE", "copias", "arquivos"))


def approx_audience_quantiles_by_state(box: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session audience per state.

    Mergeable quantile sketches with rank error about ``1/accuracy`` of the group size.
    """
    q = F.percentile_approx("publico", [0.5, 0.9, 0.99], accuracy)
    return (box.filter(F.col("uf_sala_complexo").isNotNull()).groupBy("uf_sala_complexo").agg(q.alias("_q"))
            .select("uf_sala_complexo", *[F.col("_q")[i].cast("bigint").alias(n)
                                          for i, n in enumerate(["p50", "p90", "p99"])]))


def approx_distinct_rooms_by_film(raw: DataFrame, lg_k: int = 15) -> DataFrame:
    """Approximate number of distinct rooms that showed each film.

    Mergeable HLL sketches (2^lg_k buckets) that stay exact while a film has
    few rooms; a film with a large share of the rows costs one sketch per task.
    """
    return (raw.filter(F.col("REGISTRO_SALA").isNotNull()).groupBy("CPB_ROE")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("REGISTRO_SALA", lg_k)).cast("double").alias("salas")))


def exhibitor_registry_match(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Cinema exhibitors matched to the company registry by their 14-digit tax id."""
    ex = (raw.select(digits_only("CNPJ_EXIBIDORA").alias("cnpj_exibidora"))
          .filter(F.col("cnpj_exibidora") != "")
          .groupBy("cnpj_exibidora").agg(F.count(F.lit(1)).alias("sessoes")))
    reg = (registry.select(F.concat("CNPJ_BASICO", "CNPJ_ORDEM", "CNPJ_DV").alias("cnpj_exibidora"),
                           F.struct("SITUACAO_CADASTRAL", "MUNICIPIO").alias("_m"))
           .filter(F.col("cnpj_exibidora").isNotNull())
           .groupBy("cnpj_exibidora").agg(F.min("_m").alias("_m")))
    j = ex.join(reg, "cnpj_exibidora", "left")
    return j.select("cnpj_exibidora", F.col("_m").isNotNull().alias("encontrado"),
                    F.col("_m.SITUACAO_CADASTRAL").alias("SITUACAO_CADASTRAL"),
                    F.col("_m.MUNICIPIO").alias("MUNICIPIO"), "sessoes")


def exhibitor_room_activity(box: DataFrame) -> DataFrame:
    """Per exhibitor and state: distinct rooms, first and last show day and number of show days.

    Rooms that stopped reporting show up as an early ``ultimo_dia``.  Rows
    without a show date count towards the rooms only.
    """
    day = F.to_date("data_exibicao")
    return (box.groupBy("registro_exibidor", "uf_sala_complexo")
            .agg(F.count_distinct("registro_sala").alias("salas"), F.min(day).alias("primeiro_dia"),
                 F.max(day).alias("ultimo_dia"), F.count_distinct(day).alias("dias_com_sessao")))


def weekly_chart(box: DataFrame) -> DataFrame:
    """Place, audience, change and running total of every film per cinema week (Thursday to Wednesday).

    A session counts in the week of its show, whenever it was reported.
    ``variacao`` compares with the calendar week directly before and is null if
    the film had no session then; ``semana_em_cartaz`` counts calendar weeks
    since the film's first one.  The windows run over one row per film and week.
    """
    thursday = F.date_add(F.trunc(F.date_sub(F.to_date("data_exibicao"), 3), "week"), 3)
    weeks = (sessions(box).filter(F.col("data_exibicao").isNotNull()).groupBy(thursday.alias("semana"), "cpb_roe")
             .agg(F.count("*").alias("sessoes"), F.count_distinct("registro_sala").alias("salas"),
                  F.sum("publico").alias("publico")))
    place = Window.partitionBy("semana").orderBy(F.desc("publico"), F.asc_nulls_last("cpb_roe"))
    film = Window.partitionBy("cpb_roe").orderBy("semana")
    followed = F.lag("semana").over(film) == F.date_sub("semana", 7)
    return weeks.select(
        "semana", "cpb_roe", F.row_number().over(place).alias("posicao"), "sessoes", "salas", "publico",
        F.when(followed, F.col("publico") - F.lag("publico").over(film)).alias("variacao"),
        F.sum("publico").over(film).alias("acumulado"),
        (F.datediff("semana", F.first("semana").over(film)) / 7 + 1).cast("int").alias("semana_em_cartaz"))


def monthly_figures(box: DataFrame) -> DataFrame:
    """Sessions, audience, films and rooms per month, for the country and for every state.

    Films and rooms don't add up over states, so both levels are counted from
    the same totals per month, state, film and room.  Sessions without a state
    count for the country only.
    """
    audience = lambda column, value: F.sum(F.when(F.col(column) == value, F.col("publico")).otherwise(0))
    totals = (sessions(box).filter(F.col("data_exibicao").isNotNull())
              .groupBy(F.date_format("data_exibicao", "yyyy-MM").alias("mes"), "uf_sala_complexo", "cpb_roe", "registro_sala")
              .agg(F.count("*").alias("sessoes"), F.sum("publico").alias("publico"),
                   audience("pais_obra", NATIONAL_COUNTRY).alias("publico_brasileiro"),
                   audience("legendada", SUBTITLED).alias("publico_legendado")))
    summed = ["sessoes", "publico", "publico_brasileiro", "publico_legendado"]
    country = F.grouping("uf_sala_complexo") == 1
    return (totals.groupingSets([["mes"], ["mes", "uf_sala_complexo"]], "mes", "uf_sala_complexo")
            .agg(F.when(country, "NACIONAL").otherwise("ESTADUAL").alias("nivel"), *(F.sum(c).alias(c) for c in summed),
                 F.count_distinct("cpb_roe").alias("filmes"), F.count_distinct("registro_sala").alias("salas"))
            .filter((F.col("nivel") == "NACIONAL") | F.col("uf_sala_complexo").isNotNull())
            .select("nivel", "mes", "uf_sala_complexo", *summed, "filmes", "salas"))


def subtitling_effect(box: DataFrame) -> DataFrame:
    """Mean audience of subtitled and other sessions of the same film and state, where it has both kinds."""
    subtitled = F.col("legendada") == SUBTITLED
    mean = lambda kind: F.avg(F.when(kind, F.col("publico")))
    return (sessions(box).groupBy("uf_sala_complexo", "cpb_roe")
            .agg(F.count_if(subtitled).alias("sessoes_legendadas"), F.count_if(~subtitled).alias("sessoes_outras"),
                 mean(subtitled).alias("media_legendadas"), mean(~subtitled).alias("media_outras"))
            .filter("sessoes_legendadas > 0 AND sessoes_outras > 0")
            .withColumn("diferenca", F.col("media_legendadas") - F.col("media_outras")))


def film_daily_audience(box: DataFrame) -> DataFrame:
    """Audience per film and show day, each session once."""
    return (sessions(box).filter(F.col("data_exibicao").isNotNull())
            .groupBy("cpb_roe", F.to_date("data_exibicao").alias("dia")).agg(F.sum("publico").alias("publico")))


def film_audience_forecast(box: DataFrame, horizon: int = 7, min_days: int = 3) -> DataFrame:
    """Forecast each film's daily audience for the ``horizon`` days after its last show day.

    Model: audience decays exponentially with the days since the film's first
    show, ``log(1 + publico) = a + b * t``, fitted per film by least squares.
    The fit uses only sums (n, Σt, Σy, Σt², Σty), which Spark combines map-side,
    so a film with a huge share of the sessions costs one partial row per task.
    Films with fewer than ``min_days`` show days get their mean instead.
    """
    daily = film_daily_audience(box)
    first = daily.groupBy("cpb_roe").agg(F.min("dia").alias("estreia"), F.max("dia").alias("ultimo"))
    pts = daily.join(first, "cpb_roe").select(
        "cpb_roe", "estreia", "ultimo", F.datediff("dia", "estreia").cast("double").alias("t"),
        F.log1p(F.col("publico").cast("double")).alias("y"))
    s = pts.groupBy("cpb_roe", "estreia", "ultimo").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("y")).alias("sty"))
    den = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when((F.col("n") >= min_days) & (den != 0),
                   (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / den).otherwise(F.lit(0.0))
    fit = s.select("cpb_roe", "estreia", "ultimo", "n", slope.alias("b"),
                   ((F.col("sy") - slope * F.col("st")) / F.col("n")).alias("a"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    dia = F.date_add("ultimo", F.col("h"))
    t = F.datediff(dia, F.col("estreia")).cast("double")
    return ahead.select("cpb_roe", dia.alias("dia"),
                        F.greatest(F.expm1(F.col("a") + F.col("b") * t), F.lit(0.0)).alias("previsao"),
                        F.col("a").alias("intercepto"), F.col("b").alias("inclinacao"), F.col("n").alias("dias_observados"))


# --------------------------------------------------------------------------
# Jobs over a folder of tables
# --------------------------------------------------------------------------

def cleaned_box_office_job(spark: SparkSession, root: str, uf: str | None = None) -> DataFrame:
    """The cleaned box office straight from the landed table."""
    return box_office(runtime.load(spark, root, "bilheteria"), uf)


def film_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    out = runtime.new_dir(spark, "film_dimension")
    return load_films(spark, cleaned_box_office_job(spark, root), table="filmes", export=f"{out}/csv",
                      table_path=f"{out}/table")


def state_box_office_view_job(spark: SparkSession, root: str, uf: str = "RJ") -> DataFrame:
    return state_view(spark, cleaned_box_office_job(spark, root), uf)


def box_office_preview_job(spark: SparkSession, root: str) -> DataFrame:
    return box_office_preview(cleaned_box_office_job(spark, root))


def box_office_daily_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    return box_office_daily_by_state(cleaned_box_office_job(spark, root))


def top_films_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    return top_films_by_state(cleaned_box_office_job(spark, root))


def national_share_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return national_share_by_month(cleaned_box_office_job(spark, root))


def exhibitor_share_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return exhibitor_share_by_year(cleaned_box_office_job(spark, root))


def late_reported_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    return late_reported_sessions(cleaned_box_office_job(spark, root))


def duplicate_session_report_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_session_report(runtime.load(spark, root, "bilheteria"))


def approx_audience_quantiles_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_audience_quantiles_by_state(cleaned_box_office_job(spark, root))


def approx_distinct_rooms_by_film_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_rooms_by_film(runtime.load(spark, root, "bilheteria"))


def exhibitor_registry_match_job(spark: SparkSession, root: str) -> DataFrame:
    return exhibitor_registry_match(runtime.load(spark, root, "bilheteria"),
                                    runtime.load(spark, root, "estabelecimento_rfb"))


def exhibitor_room_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return exhibitor_room_activity(cleaned_box_office_job(spark, root))


def film_audience_forecast_job(spark: SparkSession, root: str, horizon: int = 7) -> DataFrame:
    return film_audience_forecast(cleaned_box_office_job(spark, root), horizon)


def weekly_chart_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_chart(cleaned_box_office_job(spark, root))


def subtitling_effect_job(spark: SparkSession, root: str) -> DataFrame:
    return subtitling_effect(cleaned_box_office_job(spark, root))
