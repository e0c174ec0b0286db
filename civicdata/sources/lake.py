"""Parquet lake sources: file manifests, period discovery, record-type routing and consolidation.

File listings are Spark jobs over the ``binaryFile`` source without its
``content`` column, so nothing is read from the files themselves; the listing
is partitioned like any other DataFrame.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from civicdata import runtime
from civicdata.operators.frames import union_all
from civicdata.sources.archives import storage_of
from civicdata.sources.sinks import write_periods

# Footers are read on the executors; the code travels with the job.
runtime.ship_by_value(__name__)

log = logging.getLogger(__name__)

# Record types of a declaration lake, as they appear in raw file paths ("df_<type>").
RECORD_TYPES = ("00000", "00001", "01000", "01100", "01500", "01501", "01502", "02000", "03000", "03100",
                "03110", "03111", "03112", "03120", "03130", "03500", "aaaaa", "contribuintes")

_SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def _strip_scheme(c: Column) -> Column:
    return F.regexp_replace(c, _SCHEME, "")


def read_parquet_tree(spark: SparkSession, path: str, merge: bool = True) -> DataFrame:
    """Read every Parquet file in a nested folder tree, ignoring other files, schemas merged by name."""
    return (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
            .option("mergeSchema", str(merge).lower()).parquet(path))


def file_manifest(spark: SparkSession, path: str, extensions: Sequence[str] | None = None,
                  glob: str | None = None) -> DataFrame:
    """``(path, file_name, length, modificationTime)`` of the files under ``path``.

    ``extensions`` filters case-insensitively on the file suffix (``['png', 'jpg']``).
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(path).select("path", "length", "modificationTime")
    df = df.withColumn("file_name", F.regexp_extract("path", r"([^/]*)$", 1))
    if extensions:
        pattern = r"(?i)\.(" + "|".join(re.escape(e.lstrip(".")) for e in extensions) + r")$"
        df = df.filter(F.col("file_name").rlike(pattern))
    return df.select("path", "file_name", "length", "modificationTime")


def relative_path(path_col: Column, root: str) -> Column:
    """Path below ``root``, whatever URI scheme the listing reports."""
    root_plain = re.sub(_SCHEME, "", root).rstrip("/") + "/"
    return F.when(F.startswith(_strip_scheme(path_col), F.lit(root_plain)),
                  F.substring(_strip_scheme(path_col), len(root_plain) + 1, 1 << 20))


def discover_periods(spark: SparkSession, root: str, segment: int = 1, glob: str = "*.parquet") -> DataFrame:
    """Distinct values of path segment ``segment`` (1 = first folder below ``root``) of Parquet files.

    Only file names are listed; non-Parquet files and empty folders do not
    count, and the Parquet files are never opened.
    """
    files = file_manifest(spark, root, glob=glob)
    rel = relative_path(F.col("path"), root)
    seg = F.split_part(rel, F.lit("/"), F.lit(segment))
    has_folder = F.size(F.split(rel, "/")) > segment
    return files.select(seg.alias("PA"), has_folder.alias("_f")).filter("_f AND PA <> ''").select("PA").distinct()


def read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a partitioned dataset with the schema it was written from.

    Partition values are then typed by that schema (``PA`` stays text), not
    inferred from the folder names, and the columns keep their order.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def record_type(path: Column, types: Sequence[str], prefix: str = "df_") -> Column:
    """The first of ``types`` whose ``<prefix><type>`` occurs in the path, else null."""
    return F.coalesce(*(F.when(path.contains(f"{prefix}{t}"), F.lit(t)) for t in types))


def route_files(manifest: DataFrame, patterns: Sequence[str], prefix: str = "df_") -> DataFrame:
    """Tag each file with its record type; files that match none get a null ``record_type``."""
    return manifest.withColumn("record_type", record_type(F.col("path"), patterns, prefix))


def merged_schemas(files: DataFrame) -> dict[str, str]:
    """Column names and types of each ``record_type`` over all its Parquet files (``path``), in the form Spark reads.

    Single-precision floats become doubles; Spark's own merge would fail where a
    column is single precision in some files and double in others.  The executors
    read the files' footers, and only the distinct columns and types come back.
    """

    def footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = []
            for kind, path in zip(pdf["record_type"], pdf["path"]):
                fs, inner = storage_of(path)
                with fs.open_input_file(inner) as f:
                    columns = pq.read_schema(f)
                for place, field in enumerate(columns):
                    # Old-style timestamps are instants, although their files name no zone.
                    plain_time = pa.types.is_timestamp(field.type) and field.type.unit != "ns"
                    kind_of_value = from_arrow_type(field.type, prefer_timestamp_ntz=plain_time)
                    found.append((kind, field.name, place, kind_of_value.simpleString().replace("float", "double")))
            yield pd.DataFrame(found, columns=["record_type", "name", "place", "type"])

    columns = files.select("record_type", "path").mapInPandas(
        footers, "record_type string, name string, place int, type string")
    merged = columns.groupBy("record_type", "name").agg(F.min("place").alias("place"), F.collect_set("type").alias("types"))
    columns_of: dict[str, list[str]] = {}
    for row in merged.orderBy("record_type", "place", "name").collect():
        if len(row["types"]) > 1:
            raise ValueError(f"column {row['name']} of {row['record_type']} has different types: {sorted(row['types'])}")
        name = row["name"].replace("`", "``")
        columns_of.setdefault(row["record_type"], []).append(f"`{name}` {row['types'][0]}")
    return {kind: ", ".join(found) for kind, found in columns_of.items()}


def consolidate_files(spark: SparkSession, root: str, out: str, types: Sequence[str], kind_of: Callable[[Column], Column],
                      period_of: Callable[[Column], Column] | None = None, without_repeats: Sequence[str] = (),
                      period: str | None = None, parallel_types: int = 4) -> tuple[DataFrame, list[str]]:
    """Write the Parquet files under ``root`` as one dataset ``<out>/<type>`` per type, partitioned by ``PA``.

    ``kind_of`` and ``period_of`` tell a file's type and period from its path;
    without the latter the rows' own ``PA`` counts.  Only periods that are
    present in the input are replaced.  Exact repeats within a period are
    dropped for the types ``without_repeats``.  Files of no type are logged, and
    types without files are skipped and returned in the second element.

    Returns ``(counts, skipped)``; ``counts`` has the rows read and written per
    ``conjunto`` and ``PA`` of this input.
    """
    files = runtime.cut_lineage(file_manifest(spark, root, glob="*.parquet").withColumn("record_type", kind_of(F.col("path"))),
                                spark, "lake/files")
    unknown = files.filter(F.col("record_type").isNull() | ~F.col("record_type").isin(list(types)))
    if examples := unknown.select("path").take(3):
        log.warning("%d files match no record type, e.g. %s", unknown.count(), [row["path"] for row in examples])
    schemas = merged_schemas(files.filter(F.col("record_type").isin(list(types))))
    skipped = [t for t in types if t not in schemas]
    if skipped:
        log.warning("record types without files: %s", ", ".join(skipped))

    def one(t: str) -> DataFrame:
        # Spark leaves out the other types' files when it lists the folder.
        path = F.col("_metadata.file_path")
        df = (spark.read.schema(schemas[t]).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
              .parquet(root).filter(kind_of(path) == t))
        if period_of is not None:
            df = df.withColumn("PA", period_of(path))
        if period is not None:
            df = df.filter(F.col("PA") == F.lit(period))
        target = f"{out.rstrip('/')}/{t}"
        write_periods(df.distinct() if t in without_repeats else df, target)
        # Counting reads the period column only; the target may hold periods of earlier runs.
        by_period = lambda rows, name: rows.groupBy(F.col("PA").cast("string").alias("PA")).agg(F.count("*").alias(name))
        kept = spark.read.schema("PA string").parquet(target)
        return by_period(df, "linhas_lidas").join(by_period(kept, "linhas_gravadas"), "PA").select(
            F.lit(t).alias("conjunto"), "PA", "linhas_lidas", "linhas_gravadas")

    # Record types are independent jobs; running them side by side keeps the
    # cluster busy when some types are small.
    present = [t for t in types if t in schemas]
    if not present:
        return spark.createDataFrame([], "conjunto string, PA string, linhas_lidas long, linhas_gravadas long"), skipped
    with ThreadPoolExecutor(max_workers=max(1, min(parallel_types, len(present)))) as pool:
        return union_all(list(pool.map(one, present))), skipped


def consolidate(spark: SparkSession, root: str, out: str, period: str | None = None,
                types: Sequence[str] = RECORD_TYPES, prefix: str = "df_",
                parallel_types: int = 4) -> tuple[DataFrame, list[str]]:
    """Consolidate raw record files, told apart by ``<prefix><type>`` in their path, with :func:`consolidate_files`.

    Returns ``(counts, skipped)``; ``counts`` has one row per ``(registro, PA)``
    of this input, with ``n_rows``.
    """
    counts, skipped = consolidate_files(spark, root, out, types, lambda path: record_type(path, types, prefix),
                                        period=period, parallel_types=parallel_types)
    return counts.select(F.col("conjunto").alias("registro"), "PA", F.col("linhas_lidas").alias("n_rows")), skipped
