"""Mixing sources to target weights with hash-threshold histograms.

Each source gets a budget of words.  Every document has a *ticket*, a hash of
its id; a source takes all its documents a whole number of times and, once
more, those whose ticket lies under a threshold.  The threshold is found
without sorting: words are summed by source and ticket bucket, the bucket in
which the budget runs out is split into finer buckets, and so on.  Budgets are
nested: a larger budget takes every document a smaller one takes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicdata import runtime
from civicdata.llm.words import count_words, unused_name

TICKET_BITS, BUCKET_BITS = 60, 12


def ticket_of(id_column: Column) -> Column:
    return F.xxhash64(id_column).bitwiseAND(F.lit((1 << TICKET_BITS) - 1))


def source_key(source: Column) -> Column:
    """A key that is never null: null and the empty source stay apart."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def with_weights(spark: SparkSession, sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give the sources, in code-point order with null last, the repeating ``weights``.

    Places are counted per range partition and then added up, so the sources
    are never gathered in one task.
    """
    ordered = sources.orderBy(F.col("source").asc_nulls_last()).withColumn("row", F.monotonically_increasing_id())
    ordered = runtime.cut_lineage(ordered, spark, "mixing/ordered")
    part = F.shiftright("row", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ordered.groupBy(part.alias("part")).count()
             .select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    place = F.col("before") + F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    return ordered.withColumn("part", part).join(parts, "part").withColumn("weight", weight).drop(
        "part", "row", "before")


def set_targets(sources: DataFrame, total_share: float, max_repeats: int) -> DataFrame:
    """Share ``total_share`` of all words by weight; what exceeds ``max_repeats`` times a source is shared again."""
    cap = F.col("source_size") * float(max_repeats)
    total, level, capped = None, 0.0, -1
    while True:
        over = cap <= F.col("weight") * level
        row = sources.agg(F.sum("source_size").alias("words"), F.sum(F.when(over, cap)).alias("used"),
                          F.sum(F.when(~over, F.col("weight"))).alias("open"), F.count(F.when(over, 1)).alias("n")
                          ).first()
        total = (row["words"] or 0) * total_share
        if row["n"] == capped or not row["open"]:
            break
        level, capped = (total - (row["used"] or 0.0)) / row["open"], row["n"]
    share = F.col("weight") * level
    return sources.withColumn("target", F.when(cap <= share, cap).otherwise(share) if row["open"] else cap)


def find_thresholds(spark: SparkSession, rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``(key, threshold)``: documents with a smaller ticket hold about ``rest`` words of their source."""
    bounds = sources.select("key", "rest", F.lit(0).cast("long").alias("threshold"))
    for shift in range(TICKET_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        inside = rows.join(bounds, "key").filter(
            (F.col("ticket") >= F.col("threshold"))
            & (F.col("ticket") - F.col("threshold") < F.lit(1 << (shift + BUCKET_BITS))))
        buckets = inside.groupBy("key", "rest", F.shiftright("ticket", shift).alias("bucket")).agg(
            F.sum("size").alias("words"), F.count("*").alias("documents"))
        running = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        edge = (buckets.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
                .filter("before <= rest AND before + words > rest"))
        bounds = runtime.cut_lineage(
            edge.select("key", (F.col("rest") - F.col("before")).alias("rest"),
                        F.shiftleft("bucket", shift).alias("threshold"), "words", "documents"),
            spark, "mixing/bounds")
        if bounds.filter("documents > 1").isEmpty():
            break
    # The bucket left holds one document or documents with one ticket: take them if that comes nearer.
    taken = F.when(F.col("rest") * 2 >= F.col("words"), F.lit(1 << shift)).otherwise(F.lit(0))
    return bounds.select("key", (F.col("threshold") + taken).alias("threshold"))


def mixing_rules(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 source_col: str = "source", weights: Sequence[float] = (3, 1, 2), total_share: float = 1.5,
                 max_repeats: int = 2) -> tuple[DataFrame, DataFrame]:
    """Stored ``(id, key, size, ticket)`` of every document, and one rule per source.

    A rule has ``key, source_size, target, copies, threshold``: the source's
    documents are taken ``copies`` times, those under the threshold once more.
    """
    rows = runtime.cut_lineage(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                    source_key(F.col(source_col)).alias("key"), count_words(F.col(text_col)).alias("size"),
                    ticket_of(F.col(id_col)).alias("ticket")), spark, "mixing/rows")
    sources = runtime.cut_lineage(rows.groupBy("source", "key").agg(F.sum("size").alias("source_size")),
                                  spark, "mixing/sources")
    sources = runtime.cut_lineage(with_weights(spark, sources, weights), spark, "mixing/weighted")
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = runtime.cut_lineage(
        set_targets(sources, total_share, max_repeats).withColumn("copies", copies.cast("long"))
        .withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size")), spark, "mixing/targets")
    thresholds = find_thresholds(spark, rows.select("key", "size", "ticket"), sources)
    rules = sources.join(thresholds, "key", "left").select(
        "key", "source_size", "target", "copies", F.coalesce("threshold", F.lit(0)).alias("threshold"))
    return rows, runtime.cut_lineage(rules, spark, "mixing/rules")


def times_taken(ticket: Column) -> Column:
    return F.col("copies") + (ticket < F.col("threshold")).cast("long")


def mix_sizes(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``(<id_col>, size, source_size, target, taken)`` per row, ``taken`` being the words the mix takes of it.

    Null texts have size 0, a null source is a source of its own.  Rows that
    repeat an id share a ticket and are taken alike, as are rows with a null
    id.  The same rows give the same mix on every run.
    """
    rows, rules = mixing_rules(spark, docs, id_col, **options)
    return rows.join(rules, "key").select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        (F.col("size") * times_taken(F.col("ticket"))).alias("taken"))


def mix_documents(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                  **options) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, with unchanged columns."""
    _, rules = mixing_rules(spark, docs, id_col, source_col=source_col, **options)
    names = {c: unused_name(docs, c) for c in ("key", "copies", "threshold", "times")}
    rules = rules.select(*[F.col(c).alias(names[c]) for c in ("key", "copies", "threshold")])
    times = F.col(names["copies"]) + (ticket_of(F.col(id_col)) < F.col(names["threshold"])).cast("long")
    keyed = docs.withColumn(names["key"], source_key(F.col(source_col))).join(rules, names["key"])
    return keyed.withColumn(names["times"], F.explode(F.array_repeat(F.lit(1), times.cast("int")))).select(
        *docs.columns)
