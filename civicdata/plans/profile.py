"""Column profiles of tables whose values all land as text, to notice a delivery that changed its form."""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicdata import runtime
from civicdata.functions.columns import dayfirst_timestamp

LANDED_TABLES = ("bilheteria", "resultado_secao", "estabelecimento_rfb")
INTEGER = r"\A-?(0|[1-9][0-9]*)\z"
DECIMAL = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?\z"
ISO_DAY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( .*)?\z"


def is_date(text: Column) -> Column:
    """Whether the text is a real date, ``d/M/yyyy`` or ``yyyy-MM-dd``, optionally with a time ``H:m[:s]``."""
    day, time = F.substring(text, 1, 10), F.substr(text, F.lit(11))
    # A time is checked by putting a day before it in the form that is parsed with times.
    iso = dayfirst_timestamp(day).isNotNull() & dayfirst_timestamp(F.concat(F.lit("1/1/2000"), time)).isNotNull()
    # Second 60 would be read as the next minute.
    plain = ~text.rlike(r"[\r\n]|:60\z")
    return plain & F.when(text.rlike(ISO_DAY), iso).otherwise(dayfirst_timestamp(text).isNotNull())


def profile_columns(table: DataFrame, missing: Sequence[str] = ("", "NA")) -> DataFrame:
    """Per column: rows, missing and distinct values, the least and greatest value, and the type that fits all.

    ``missing`` lists texts that stand for a missing value, as null does.  Types
    are tried in the order inteiro, decimal, data, texto.  Codes with leading
    zeros are no numbers, as they would lose them.

    The table is read once.  Equal values are counted before the shuffle, and
    every distinct value is looked at once, so a value that fills most of a
    column costs one row a task.
    """
    spark = table.sparkSession
    cells = F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(f"`{c}`").cast("string").alias("valor"))
                      for c in table.columns])
    values = table.select(F.inline(cells)).groupBy("coluna", "valor").agg(F.count("*").alias("n"))
    # An empty table has columns, too.
    named = spark.createDataFrame([(c, None, 0) for c in table.columns], "coluna string, valor string, n long")
    valor = F.col("valor")
    # Null where the value is missing, which the aggregates pass over.
    given = F.when(~valor.isin(*missing), valor) if missing else valor
    values = values.union(named).withColumn("valor", given)
    whole = valor.rlike(INTEGER) & valor.try_cast("bigint").isNotNull()
    all_are = lambda test: F.bool_and(F.when(valor.isNotNull(), test))
    return values.groupBy("coluna").agg(
        F.sum("n").alias("linhas"), F.sum(F.when(valor.isNull(), F.col("n")).otherwise(0)).alias("vazios"),
        F.count("valor").alias("distintos"), F.min("valor").alias("menor"), F.max("valor").alias("maior"),
        F.when(F.count("valor") == 0, F.lit(None)).when(all_are(whole), "inteiro")
        .when(all_are(valor.rlike(DECIMAL)), "decimal").when(all_are(is_date(valor)), "data")
        .otherwise("texto").alias("tipo"))


def profile_tables(tables: Mapping[str, DataFrame], missing: Sequence[str] = ("", "NA")) -> DataFrame:
    """:func:`profile_columns` of several tables, each row with its table's name."""
    return functools.reduce(DataFrame.union, [
        profile_columns(table, missing).select(F.lit(name).alias("tabela"), "*") for name, table in tables.items()])


def landed_columns_job(spark: SparkSession, root: str, missing: Sequence[str] = ("", "NA")) -> DataFrame:
    return profile_tables({name: runtime.load(spark, root, name) for name in LANDED_TABLES}, missing)
