"""Near-duplicate embeddings by random-hyperplane sign hashing.

Each vector gets one code per hash table, the signs of its products with that
table's random hyperplanes.  Two vectors at angle ``a`` agree on a sign with
probability ``1 - a/pi``, so similar ones share the code of some table; the
number of tables keeps the chance of missing a pair at the threshold under
``miss``.  Vectors that share a code are compared by exact cosine in double
precision, in blocks of matrix products.  A pair that meets in several tables
counts in the first of them only.

Equal vectors are one class with a weight, so copies are never paired with
each other; a code shared by very many vectors is dealt out over tasks (see
``cells``).  Tasks report a count per vector and a spanning forest of links,
never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import FloatType

from civicdata import runtime
from civicdata.llm.cells import INDEXED, PROBING, deal_cells, whole_cells
from civicdata.llm.components import components, join_labels

runtime.ship_by_value(__name__)

SEED = 20240607
ROWS_AT_ONCE = 512
MAX_TABLES = 127


def plan_tables(vectors: int, threshold: float, miss: float, bucket: int = 1024) -> tuple[int, int]:
    """Signs per code and number of tables: buckets of about ``bucket`` vectors, pairs missed with chance ``miss``."""
    agree = 1 - math.acos(threshold) / math.pi
    bits = min(24, max(4, math.ceil(math.log2(max(vectors, 1) / bucket)))) if vectors > bucket else 4
    while True:
        tables = math.ceil(math.log(miss) / math.log1p(-agree ** bits))
        if tables <= MAX_TABLES:
            return bits, tables
        bits -= 1


def hyperplanes(dimensions: int, bits: int, tables: int) -> np.ndarray:
    return np.random.default_rng([SEED, dimensions]).standard_normal((dimensions, tables * bits))


def usable(vector: np.ndarray | None) -> bool:
    """Whether the vector has a direction: present, finite in every component and not all zero."""
    if vector is None or not len(vector):
        return False
    values = pd.to_numeric(pd.Series(vector), errors="coerce").to_numpy(float) if vector.dtype == object else vector
    return bool(np.isfinite(values).all() and values.any())


def directions(vectors: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Equal-length vectors as doubles, scaled by powers of two so that squares stay finite, and their norms."""
    x = np.stack(vectors).astype(np.float64)
    x = np.ldexp(x, -np.frexp(np.abs(x).max(axis=1))[1][:, None])
    return x, np.sqrt(np.einsum("ij,ij->i", x, x))


def sign_codes(vectors: pd.Series, bits: int, tables: int) -> list[np.ndarray]:
    """One code per table for each vector."""
    codes: list[np.ndarray] = [np.empty(0, np.int64)] * len(vectors)
    lengths = vectors.map(len).to_numpy()
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        x, _ = directions([vectors.iloc[i] for i in at])
        signs = (x @ hyperplanes(int(length), bits, tables) > 0).reshape(len(at), tables, bits)
        packed = signs @ (1 << np.arange(bits, dtype=np.int64))
        for i, row in zip(at, packed):
            codes[i] = row
    return codes


def linked_within(x: np.ndarray, norms: np.ndarray, codes: np.ndarray, table: int, indexed: np.ndarray,
                  probing: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of one cell with cosine >= ``threshold``, and whether this table is the first in which each pair meets."""
    same = np.array_equal(indexed, probing)
    for at in range(0, len(probing), ROWS_AT_ONCE):
        rows = probing[at: at + ROWS_AT_ONCE]
        rough = (x[rows] @ x[indexed].T) / np.outer(norms[rows], norms[indexed])
        i, j = np.nonzero(rough >= threshold - 1e-9)
        left, right = rows[i], indexed[j]
        if same:
            left, right = left[left < right], right[left < right]
        cosine = np.einsum("ij,ij->i", x[left], x[right]) / (norms[left] * norms[right])
        left, right = left[cosine >= threshold], right[cosine >= threshold]
        yield left, right, ~(codes[left, :table] == codes[right, :table]).any(axis=1)


def compare(spark: SparkSession, classes: DataFrame, threshold: float, bits: int, tables: int,
            part_size: int) -> DataFrame:
    """``(a, b, n)``: class ``a`` is linked to ``n`` other vectors found in one cell, and connected to class ``b``."""

    @pandas_udf("array<long>")
    def codes_of(vectors: pd.Series) -> pd.Series:
        return pd.Series(sign_codes(vectors, bits, tables))

    def count_links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_cells(frames):
            for cell, group in frame.groupby("cell", sort=False):
                role, lengths = group["role"].to_numpy(), group["vector"].map(len).to_numpy()
                weight, name = group["n"].to_numpy(), group["class"].to_numpy()
                labels, found = np.arange(len(group)), np.zeros(len(group), np.int64)
                for length in np.unique(lengths):
                    own = np.flatnonzero(lengths == length)
                    x, norms = directions([group["vector"].iloc[i] for i in own])
                    codes = np.stack([group["codes"].iloc[i] for i in own])
                    tree, probe = np.flatnonzero(role[own] != PROBING), np.flatnonzero(role[own] != INDEXED)
                    for i, j, new in linked_within(x, norms, codes, cell >> 56, tree, probe, threshold):
                        labels = join_labels(labels, own[i], own[j])
                        np.add.at(found, own[i[new]], weight[own[j[new]]])
                        np.add.at(found, own[j[new]], weight[own[i[new]]])
                told = np.flatnonzero((found > 0) | (labels != np.arange(len(group))))
                yield pd.DataFrame({"a": name[told], "b": name[labels[told]], "n": found[told]})

    coded = runtime.cut_lineage(classes.withColumn("codes", codes_of("vector")), spark, "embeddings/codes")
    items = coded.select("class", "vector", "n", "codes", F.posexplode("codes").alias("table", "bucket"))
    return deal_cells(spark, items, "class", part_size).mapInPandas(count_links, "a binary, b binary, n long")


def embedding_groups(spark: SparkSession, vectors: DataFrame, id_col: str = "vec_id",
                     vector_col: str = "embedding", threshold: float = 0.95, miss: float = 1e-7,
                     part_size: int = 2048) -> DataFrame:
    """``(<id_col>, n_links, component_id, kept)`` per row; vectors with cosine >= ``threshold`` are linked.

    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id reachable through links and ``kept`` marks the row that has it.
    Null, empty and all-zero vectors and those with a null or non-finite
    component link with nothing and keep their own id, as do vectors of
    different lengths among themselves.  Rows with a null id take part; their
    ``kept`` is false unless they are alone.  Rows that repeat an id are
    separate vectors.  An empty table gives an empty result.
    """
    number = "float" if isinstance(vectors.schema[vector_col].dataType.elementType, FloatType) else "double"

    @pandas_udf("binary")
    def packed(column: pd.Series) -> pd.Series:
        kind = np.float32 if number == "float" else np.float64
        return pd.Series([(np.asarray(v, kind) + 0).tobytes() if usable(v) else None for v in column], dtype=object)

    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast(f"array<{number}>").alias("vector"))
    rows = runtime.cut_lineage(rows.withColumn("class", F.unhex(F.md5(packed("vector")))), spark, "embeddings/rows")
    classes = runtime.cut_lineage(
        rows.filter("class IS NOT NULL").groupBy("class")
        .agg(F.count("*").alias("n"), F.min("id").alias("least"), F.any_value("vector").alias("vector")),
        spark, "embeddings/classes")
    bits, tables = plan_tables(classes.count(), threshold, miss)
    found = runtime.cut_lineage(
        compare(spark, classes.select("class", "vector", "n"), threshold, bits, tables, part_size),
        spark, "embeddings/links")
    stars = components(spark, found.select("a", "b"))
    counts = found.groupBy(F.col("a").alias("class")).agg(F.sum("n").alias("linked"))
    rooted = runtime.cut_lineage(
        classes.select("class", "n", "least").join(counts, "class", "left")
        .join(stars.withColumnRenamed("node", "class"), "class", "left")
        .withColumn("root", F.coalesce("root", "class")), spark, "embeddings/rooted")
    named = rooted.groupBy("root").agg(F.min("least").alias("component"))
    labels = runtime.cut_lineage(
        rooted.join(named, "root").select(
            "class", "component", (F.col("n") - 1 + F.coalesce("linked", F.lit(0))).alias("links"))
        .filter("links > 0"), spark, "embeddings/labels")
    component = F.coalesce("component", "id")
    return rows.select("id", "class").join(labels, "class", "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
