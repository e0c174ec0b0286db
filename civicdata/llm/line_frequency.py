"""Removing boilerplate lines by how much of a site carries them.

Pages are grouped by host.  A line that stands on more than ``ratio`` of a
host's pages (menus, notices, footers) is dropped from that host's pages; the
same line stays elsewhere.  Only line hashes are counted and shuffled, and a
host's boilerplate is a short list by construction: with ``n`` lines a page,
at most ``n / ratio`` lines can reach the ratio.

An article that a host publishes in many versions repeats its lines as often
as a footer does, but always in the same company.  So pages that share most of
their text besides any one line count as one page.  They are found by the
smallest hashes of their three-word windows: pages with one of the first few
in common are compared with one page among them, by all the hashes kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicdata import runtime
from civicdata.llm.components import components
from civicdata.llm.mixing import source_key
from civicdata.llm.words import unused_name

# Hashes kept of every page, and how many of them bring pages together.
SKETCH, MEETING = 32, 8


def line_mark(line: Column) -> Column:
    """Hash of a line without the white space around it."""
    return F.xxhash64(F.trim(line, F.lit(" \t\r\x0b\x0c")))


def smallest_windows(words: Column) -> Column:
    """The ``SKETCH`` smallest hashes of three neighbouring words."""
    windows = F.transform(words, lambda w, i: F.hash(w, F.get(words, i + 1), F.get(words, i + 2)))
    return F.slice(F.array_distinct(F.sort_array(windows)), 1, SKETCH)


def versions(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``(node, root)``: pages that are versions of another page, and the page that stands for them."""
    met = pages.select("key", "page", F.explode(F.slice("sketch", 1, MEETING)).alias("window"))
    centres = runtime.cut_lineage(
        met.groupBy("key", "window").agg(F.min("page").alias("centre"), F.max("page").alias("last"))
        .filter("centre < last").drop("last"), spark, "lines/centres")
    pairs = met.join(centres, ["key", "window"]).filter("page <> centre").select("page", "centre").distinct()
    sides = pages.select("page", "sketch", "lines", "chars")
    pairs = pairs.join(sides, "page").join(sides.toDF("centre", "sketch_c", "lines_c", "chars_c"), "centre")
    union = F.slice(F.sort_array(F.array_union("sketch", "sketch_c")), 1, SKETCH)
    alike = F.size(F.array_intersect(union, F.array_intersect("sketch", "sketch_c"))) / F.size(union)
    # The longest common line may be boilerplate, so the rest has to be alike without it.
    longest = F.coalesce(F.array_max(F.array_intersect("lines", "lines_c"))["chars"], F.lit(0))
    both = F.col("chars") + F.col("chars_c")
    same = both * alike / (1 + alike) - longest > (both / 2 - longest) / 2
    links = runtime.cut_lineage(pairs.filter(same).select(F.col("page").alias("a"), F.col("centre").alias("b")),
                                spark, "lines/links")
    return components(spark, links)


def frequent_lines(spark: SparkSession, pages: DataFrame, text_col: str, host_col: str, ratio: float,
                   min_pages: int) -> DataFrame:
    """``(key, marks)``: the marks of each host's boilerplate lines."""
    key, text = source_key(F.col(host_col)), F.col(text_col)
    lines = F.array_distinct(F.transform(F.split(text, "\n"), lambda line: F.struct(
        F.length(F.trim(line, F.lit(" \t\r\x0b\x0c"))).alias("chars"), line_mark(line).alias("mark"))))
    marked = runtime.cut_lineage(
        pages.filter(text.isNotNull()).select(
            key.alias("key"), F.xxhash64(key, text).alias("page"), F.length(text).alias("chars"),
            F.filter(lines, lambda line: line["chars"] > 0).alias("lines"), F.split(text, " ").alias("words"))
        .withColumn("sketch", smallest_windows(F.col("words"))).drop("words").distinct(), spark, "lines/pages")
    grouped = marked.join(versions(spark, marked), F.col("page") == F.col("node"), "left").select(
        "key", F.coalesce("root", "page").alias("page"), "lines.mark")
    totals = grouped.select("key", "page").distinct().groupBy("key").agg(F.count("*").alias("pages"))
    counts = grouped.select("key", "page", F.explode("mark").alias("mark")).distinct().groupBy("key", "mark").agg(
        F.count("*").alias("n")).filter(F.col("n") >= min_pages)
    totals = runtime.cut_lineage(totals, spark, "lines/hosts")
    return runtime.cut_lineage(
        counts.join(totals, "key").filter(F.col("n") > F.col("pages") * ratio)
        .groupBy("key").agg(F.collect_set("mark").alias("marks")), spark, "lines/frequent")


def drop_frequent_lines(spark: SparkSession, pages: DataFrame, text_col: str = "text", host_col: str = "source",
                        ratio: float = 0.05, min_pages: int = 5, dropped_col: str | None = None) -> DataFrame:
    """``pages`` with boilerplate lines removed from the text; other columns and rows are unchanged.

    A line is boilerplate if it stands on at least ``min_pages`` pages of its
    host and on more than ``ratio`` of them.  Pages with equal texts count
    once, and so do pages that share most of their other text, so a page with
    many copies or versions is not taken for boilerplate.  Lines are compared
    without the white space around them; blank lines always stay.  Null texts
    stay null, and a null host is a host of its own.  With ``dropped_col`` the
    number of dropped lines is added under that name.
    """
    frequent = frequent_lines(spark, pages, text_col, host_col, ratio, min_pages)
    key, marks, kept = (unused_name(pages, c) for c in ("key", "marks", "kept"))
    lines = F.split(text_col, "\n")
    joined = pages.withColumn(key, source_key(F.col(host_col))).join(frequent.toDF(key, marks), key, "left")
    joined = joined.withColumn(kept, F.when(
        F.col(marks).isNotNull(), F.filter(lines, lambda line: ~F.array_contains(F.col(marks), line_mark(line)))))
    dropped = F.coalesce(F.size(lines) - F.size(kept), F.lit(0))
    columns = [F.coalesce(F.array_join(kept, "\n"), F.col(text_col)).alias(c) if c == text_col else F.col(c)
               for c in pages.columns if c != dropped_col]
    return joined.select(*columns, *([dropped.cast("long").alias(dropped_col)] if dropped_col else []))
