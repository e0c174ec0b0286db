"""Vectors clustered around centroids, with distance bounds that moving centroids loosen as little as geometry allows.

Every vector keeps a lower bound on its distance to all centroids but its own.
As long as its own centroid is nearer than that, no other distance is needed.
When centroids move, the bound must be loosened.  The plain way takes off the
greatest drift of any centroid.  Here a cluster is a sphere around its old
centroid, and for each other centroid that moved from ``p`` to ``q`` the loss
is bounded in the plane through ``p``, ``q`` and the sphere's centre:

    |x - p| - |x - q| = 2 (x - m)(q - p) / (|x - p| + |x - q|) <= |q - p| cos(a)

where ``m`` is the middle between ``p`` and ``q`` and ``a`` the angle at ``m``
between ``q - p`` and the vector ``x``.  The sphere's members are seen from
``m`` at ``a`` or more if ``a`` is the angle to its centre less half the
sphere's apparent size.  Centroids that move sideways or away cost little or
nothing.  Vectors whose bound no longer decides are compared with every centroid.

Components are whole numbers, so assignments, ties and means are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from civicdata import runtime

runtime.ship_by_value(__name__)

# Components are held within this limit, so that squared distances of 64 components fit 64-bit integers.
LIMIT = 1 << 27
# Up to here products of whole numbers are exact in double precision.
EXACT_IN_DOUBLES = 1 << 22
# Bounds are widened by this share, which covers the rounding of roots and angles many times over.
SLACK = 1e-6


@dataclass
class Step:
    """Centroids of one assignment, and how much each cluster's lower bounds lost since the one before."""

    centroids: np.ndarray
    loosened: np.ndarray | None = None


def whole_vector(vector: np.ndarray | None, dimensions: int, scale: float) -> bytes | None:
    """``floor(scale * x)`` of each component as 32-bit integers; None for vectors that cannot be clustered."""
    if vector is None or len(vector) != dimensions:
        return None
    values = np.array([np.nan if x is None else x for x in vector] if vector.dtype == object else vector, np.float64)
    if not np.isfinite(values).all():
        return None
    with np.errstate(over="ignore"):
        return np.clip(np.floor(scale * values), -LIMIT, LIMIT).astype("<i4").tobytes()


def unpacked(vectors: pd.Series, dimensions: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), "<i4").reshape(-1, dimensions).astype(np.int64)


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid."""
    if max(np.abs(x).max(initial=0), np.abs(centroids).max(initial=0)) <= EXACT_IN_DOUBLES:
        products = (x.astype(np.float64) @ centroids.T.astype(np.float64)).astype(np.int64)
    else:
        products = x @ centroids.T
    return (x * x).sum(axis=1)[:, None] - 2 * products + (centroids * centroids).sum(axis=1)


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """How much the distance to any other centroid may have shrunk for the members of each cluster.

    ``radius[i]`` is at least the distance of every member of cluster ``i`` to ``old[i]``.
    """
    old, new = old.astype(np.float64), new.astype(np.float64)
    move, middle = new - old, (new + old) / 2
    drift = np.sqrt((move * move).sum(axis=1))
    loss = np.zeros((len(old), len(old)))
    for i, centre in enumerate(old):
        view = centre - middle
        away = np.sqrt((view * view).sum(axis=1))
        with np.errstate(divide="ignore", invalid="ignore"):
            angle = np.arccos(np.clip((view * move).sum(axis=1) / (away * drift), -1, 1))
            angle -= np.arcsin(np.clip(radius[i] / away, 0, 1))
        # From inside the sphere its members are seen in every direction.
        apart = (away > radius[i]) & (drift > 0)
        loss[i] = drift * np.where(apart, np.cos(np.clip(angle, 0, np.pi / 2)), 1.0)
        loss[i, i] = 0
    return loss.max(axis=1) * (1 + SLACK) + SLACK * drift.max(initial=0)


def assign(x: np.ndarray, cluster: np.ndarray, lower: np.ndarray, step: Step) -> tuple[np.ndarray, ...]:
    """Nearest centroid of every vector, its squared distance, and the new lower bounds."""
    cluster, lower = cluster.copy(), lower.copy()
    if step.loosened is None:
        unsure, distance = np.ones(len(x), bool), np.zeros(len(x), np.int64)
    else:
        apart = x - step.centroids[cluster]
        distance = (apart * apart).sum(axis=1)
        lower -= step.loosened[cluster]
        unsure = np.sqrt(distance) * (1 + SLACK) >= lower
    if unsure.any():
        found = squared_distances(x[unsure], step.centroids)
        nearest = found.argmin(axis=1)  # the smallest number among equals
        each = np.arange(len(found))
        cluster[unsure], distance[unsure] = nearest, found[each, nearest]
        found[each, nearest] = np.iinfo(np.int64).max
        lower[unsure] = np.sqrt(found.min(axis=1).astype(np.float64)) * (1 - SLACK)
    return cluster, distance, lower


def assigned(rows: DataFrame, step: Step) -> DataFrame:
    """``rows`` with their ``cluster``, squared ``distance`` and bound ``lower`` brought up to date."""
    dimensions = step.centroids.shape[1]

    @pandas_udf("cluster int, distance long, lower double")
    def update(vectors: pd.Series, cluster: pd.Series, lower: pd.Series) -> pd.DataFrame:
        found = assign(unpacked(vectors, dimensions), cluster.to_numpy(), lower.to_numpy(), step)
        return pd.DataFrame(dict(zip(("cluster", "distance", "lower"), found)))

    return rows.select("id", "vector", update("vector", "cluster", "lower").alias("now")).select("id", "vector", "now.*")


def cluster_sums(rows: DataFrame, dimensions: int) -> tuple[dict[int, tuple[int, list[int]]], dict[int, int]]:
    """Size and component sums of every cluster, and its greatest squared distance; tasks add up their own rows first."""

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for frame in frames:
            x, cluster = unpacked(frame["vector"], dimensions), frame["cluster"].to_numpy()
            for c in np.unique(cluster):
                own = x[cluster == c]
                total[c] = total.get(c, 0) + np.append(own.sum(axis=0), len(own))
        for c, sums in total.items():
            yield pd.DataFrame({"cluster": c, "part": np.arange(dimensions + 1), "sum": sums})

    parts = rows.select("vector", "cluster").mapInPandas(add_up, "cluster int, part int, sum long")
    sums: dict[int, dict[int, int]] = {}
    for row in parts.groupBy("cluster", "part").agg(F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum")).collect():
        sums.setdefault(row["cluster"], {})[row["part"]] = int(row["sum"])
    far = {row["cluster"]: row["far"] for row in rows.groupBy("cluster").agg(F.max("distance").alias("far")).collect()}
    return {c: (own[dimensions], [own[i] for i in range(dimensions)]) for c, own in sums.items()}, far


def moved(centroids: np.ndarray, sums: dict[int, tuple[int, list[int]]]) -> np.ndarray:
    """The floor of each cluster's exact mean; empty clusters keep their centroid."""
    return np.array([[s // sums[c][0] for s in sums[c][1]] if c in sums else old
                     for c, old in enumerate(centroids.tolist())], np.int64)


def cluster_vectors(spark: SparkSession, vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    dimensions: int = 64, clusters: int = 40, rounds: int = 5, scale: float = 256.0,
                    seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``(<id_col>, cluster, distance)`` of every vector that can be clustered, and the final centroids.

    Components are taken as ``floor(scale * x)``, within ±2**27.  Vectors that
    are null, of another length, or hold a null or non-finite component are left
    out.  The first centroids are the vectors whose ids have the smallest hashes;
    fewer vectors than ``clusters`` make fewer clusters.  Equal vectors may start
    several clusters; all then go to the first.  Repeated and null ids are rows
    like any other, and other columns are ignored.  An empty table gives an
    empty result and no centroids.
    """

    @pandas_udf("binary")
    def whole(column: pd.Series) -> pd.Series:
        return pd.Series([whole_vector(vector, dimensions, scale) for vector in column], dtype=object)

    rows = vectors.select(F.col(id_col).alias("id"), whole(vector_col).alias("vector"),
                          F.lit(0).alias("cluster"), F.lit(0.0).alias("lower"))
    rows = runtime.cut_lineage(rows.filter("vector IS NOT NULL"), spark, "centroids/vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = rows.select("vector", order.alias("hash")).orderBy("hash", "vector").limit(clusters).toPandas()
    if first.empty:
        return rows.select(F.col("id").alias(id_col), "cluster", F.lit(0).cast("long").alias("distance")), \
            np.empty((0, dimensions), np.int64)
    step = Step(unpacked(first["vector"], dimensions))
    for _ in range(rounds):
        rows = runtime.cut_lineage(assigned(rows, step), spark, "centroids/assigned")
        sums, far = cluster_sums(rows, dimensions)
        centroids = moved(step.centroids, sums)
        radius = np.array([np.sqrt(float(far.get(c, 0))) * (1 + SLACK) for c in range(len(centroids))])
        step = Step(centroids, loosening(step.centroids, centroids, radius))
    rows = runtime.cut_lineage(assigned(rows, step).select("id", "cluster", "distance"), spark, "centroids/final")
    return rows.withColumnRenamed("id", id_col), step.centroids
