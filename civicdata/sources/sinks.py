"""Sinks: Parquet datasets, period-partitioned datasets, delimited exports and catalog tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the Parquet dataset at ``path``."""
    df.write.mode("overwrite").parquet(path)


def rebalanced(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Prepare ``df`` for a write partitioned by ``by``.

    The rebalance hint lets adaptive execution group rows by the partition
    columns, split a partition value that holds a large share of the rows
    over several tasks and merge small ones, so the write produces few,
    evenly sized files instead of one file per task and partition value.
    """
    return df.hint("rebalance", *by)


def write_periods(df: DataFrame, path: str, by: Sequence[str] = ("PA",)) -> None:
    """Write partitioned by ``by``, replacing only the partitions present in ``df``."""
    (rebalanced(df, by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def write_delimited(df: DataFrame, path: str, sep: str = ";", encoding: str = "UTF-8",
                    header: bool = True, single_file: bool = False) -> None:
    """Export delimited text with a header, values written exactly as they are.

    Blanks are kept, empty strings are written as ``""`` and nulls as an empty
    field, so a reader can tell them apart.  ``single_file`` funnels the
    export through one task and is meant for small extracts only.
    """
    if single_file:
        df = df.coalesce(1)
    (df.write.mode("overwrite").option("header", str(header).lower()).option("sep", sep)
     .option("encoding", encoding).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("emptyValue", '""').option("nullValue", "")
     .csv(path))


def append_table(df: DataFrame, table: str, path: str | None = None) -> None:
    """Append to a catalog table, creating it (optionally at ``path``) if absent."""
    writer = df.write.mode("append").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def replace_table(df: DataFrame, table: str, path: str | None = None,
                  types: Mapping[str, str] | None = None) -> None:
    """Replace a catalog table, optionally casting columns to declared types first."""
    if types:
        df = df.withColumns({c: F.col(c).cast(t) for c, t in types.items() if c in df.columns})
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def put_files(df: DataFrame, table: str, by: str) -> None:
    """Load landed files into a catalog table partitioned by ``by``, the column that names a row's file.

    Only the partitions of the files in ``df`` are replaced, so loading a file
    again, for instance after a run that was cut short, leaves no repeated rows.
    """
    spark = df.sparkSession
    df = df.select(*(c for c in df.columns if c != by), by)
    if not spark.catalog.tableExists(table):
        df.limit(0).write.partitionBy(by).format("parquet").saveAsTable(table)
    rows = rebalanced(df.select(*spark.table(table).columns), [by])
    # An insert into a catalog table takes this mode from the session only, not from the writer's options.
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        rows.write.mode("overwrite").insertInto(table)
    finally:
        spark.conf.set(mode, before)


def publish_table_view(spark: SparkSession, name: str, table: str, column: str, value: str) -> None:
    """Publish the rows of a catalog table with one value of ``column`` as a view that other sessions can query."""
    quoted = lambda full: ".".join("`" + part.replace("`", "``") + "`" for part in full.split("."))
    text = value.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(name)} AS SELECT * FROM {quoted(table)} WHERE {quoted(column)} = '{text}'")


def publish_view(spark: SparkSession, name: str, df: DataFrame, global_view: bool = False) -> DataFrame:
    """Name a query for the session (or all sessions) and return the view as a DataFrame."""
    if global_view:
        df.createOrReplaceGlobalTempView(name)
        return spark.table(f"global_temp.{name}")
    df.createOrReplaceTempView(name)
    return spark.table(name)
