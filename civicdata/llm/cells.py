"""Bucketed candidate search in which no bucket is too large for a task.

Similarity operators hash their items into buckets and compare the items of
one bucket.  A bucket may hold a large share of all items, so it is dealt out
as square *cells*: its items fall into ``p`` parts by hash, and cell
``(s, q)`` with ``s <= q`` meets part ``s`` with part ``q``.  Every pair of the
bucket meets in exactly one cell, and a cell holds about twice ``part_size``
items however large the bucket is.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicdata import runtime

runtime.ship_by_value(__name__)

# A cell number holds, from the top: 7 bits table, 32 bits bucket, 12 bits for each of the two parts.
PART_BITS = 12
MAX_PARTS = (1 << PART_BITS) - 1

INDEXED, PROBING, BOTH = 1, 2, 3


def deal_cells(spark: SparkSession, items: DataFrame, item: str, part_size: int) -> DataFrame:
    """Replace ``table`` (< 128) and ``bucket`` (< 2**32) by ``cell`` and ``role``, sorted by cell within tasks.

    ``item`` is the column that decides an item's part.  ``role`` says whether
    the row is to be indexed in the cell, to probe it, or both.  Beyond
    ``MAX_PARTS`` parts a bucket's cells grow instead; nothing is left out.
    """
    big = runtime.cut_lineage(
        items.groupBy("table", "bucket").count().filter(F.col("count") > part_size)
        .withColumn("parts", F.least(F.ceil(F.col("count") / part_size), F.lit(MAX_PARTS)).cast("int"))
        .drop("count"), spark, "cells/big")
    parted = (items.join(big, ["table", "bucket"], "left")
              .withColumn("parts", F.coalesce("parts", F.lit(1)))
              .withColumn("part", F.pmod(F.xxhash64(item), F.col("parts")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    first, second = F.least("part", "other"), F.greatest("part", "other")
    cell = (F.shiftleft(F.col("table").cast("long"), 32 + 2 * PART_BITS)
            .bitwiseOR(F.shiftleft(F.col("bucket").cast("long"), 2 * PART_BITS))
            .bitwiseOR(F.shiftleft(first.cast("long"), PART_BITS)).bitwiseOR(second.cast("long")))
    role = (F.when(F.col("part") == F.col("other"), BOTH)
            .when(F.col("part") < F.col("other"), INDEXED).otherwise(PROBING))
    return (parted.withColumns({"cell": cell, "role": role})
            .drop("table", "bucket", "parts", "part", "other")
            .repartition("cell").sortWithinPartitions("cell"))


def whole_cells(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Regroup a task's sorted batches so that no cell is cut in two."""
    rest: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        cells = frame["cell"].to_numpy()
        start = int(cells.searchsorted(cells[-1]))
        if start == 0 and rest and rest[-1]["cell"].iloc[-1] == cells[0]:
            rest.append(frame)
            continue
        done = pd.concat([*rest, frame.iloc[:start]], ignore_index=True)
        if len(done):
            yield done
        rest = [frame.iloc[start:]]
    if rest:
        yield pd.concat(rest, ignore_index=True)
