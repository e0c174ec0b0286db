"""Quality rules: counts per text and divergence from the text's language.

Every text is described by two histograms: its characters by class and its
share of the language's commonest words.  Both are compared with the
language's own histograms over the whole corpus by Jensen-Shannon distance
(0 the same, 1 nothing in common).  Shouted text, symbol noise, tables and
word salad all move away from their language.  Short texts scatter by chance,
so each distance counts only from a minimum length on.

All of it runs in Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicdata import runtime
from civicdata.llm.words import words_of

WINDOW_WORDS = 3
# Regular expressions of what does not belong to each kind of character.
OUTSIDE = {"upper": r"[^\p{Lu}]+", "letters": r"[^\p{L}]+", "digits": r"[^\p{N}]+",
           "symbols": r"[^#*$%&|<>]+"}
CLASSES = ["upper", "lower", "digits", "symbols"]  # all other characters are punctuation


def char_count(text: Column, outside: str) -> Column:
    return F.length(F.regexp_replace(text, outside, ""))


def same_window_hash(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b).bitwiseAND(F.col("hash_bits")) == 0


def repeated_words(windows: str) -> Column:
    """Words covered by windows of words that occur more than once in ``words``.

    ``windows`` names a sorted array of numbers whose ``hash_bits`` are a window's
    hash and whose other bits are its start: equal windows stand side by side, and
    their words are compared as well.
    """
    start = lambda w: w.bitwiseAND(F.bitwise_not("hash_bits")).cast("int")
    same_word = lambda a, b, i: F.get("words", start(a) + i) == F.get("words", start(b) + i)
    same = lambda a, b: F.coalesce(
        same_window_hash(a, b) & same_word(a, b, 0) & same_word(a, b, 1) & same_word(a, b, 2), F.lit(False))
    repeated = F.filter(windows, lambda w, i: same(w, F.get(windows, i - 1)) | same(w, F.get(windows, i + 1)))
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, start)), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda done, at: F.struct(
            (at + WINDOW_WORDS).alias("end"),
            (done["n"] + F.least(F.lit(WINDOW_WORDS), at + WINDOW_WORDS - done["end"])).alias("n")))
    return covered["n"]


def text_counts(docs: DataFrame, text_col: str, *kept: Column) -> DataFrame:
    """Counts of every text beside the ``kept`` columns: words, symbols, repeats and character classes."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    df = docs.select(*kept, text.alias("text")).withColumn("words", words_of(F.col("text")))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    df = df.withColumns({"n_words": F.size("words").cast("long"), "lines": lines, "joined": F.array_join("words", "")})
    # Most characters are plain small letters, so only the others are sorted into classes.
    df = df.withColumn("others", F.regexp_replace("joined", "[a-z]+", ""))
    df = df.withColumns({
        "word_chars": F.length("joined").cast("long"),
        **{name: char_count(F.col("others"), outside).cast("long") for name, outside in OUTSIDE.items()},
        "hash_bits": F.expr("-shiftleft(1L, length(bin(n_words)))")})
    hashes = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    df = df.withColumn("hashes", F.slice(hashes, 1, F.greatest(F.size("words") - (WINDOW_WORDS - 1), F.lit(0))))
    # Only texts with equal hashes can repeat a window.
    df = df.withColumn("windows", F.when(
        F.size(F.array_distinct("hashes")) < F.size("hashes"),
        F.sort_array(F.transform("hashes", lambda h, i: h.bitwiseAND(F.col("hash_bits")).bitwiseOR(i.cast("long")))))
        .otherwise(F.array().cast("array<long>")))
    df = df.withColumn("alike", F.filter("windows", lambda w, i: (
        same_window_hash(w, F.get("windows", i + 1)) | same_window_hash(w, F.get("windows", i - 1)))))
    return df.withColumns({
        "lower": F.col("word_chars") - F.length("others") + F.col("letters") - F.col("upper"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "n_repeat_words": repeated_words("alike").cast("long"),
    }).drop("text", "lines", "joined", "others", "hash_bits", "hashes", "windows", "alike", "letters")


def common_words(spark: SparkSession, docs: DataFrame, text_col: str, lang_col: str, n: int) -> DataFrame:
    """``(lang, common, shares)``: each language's ``n`` commonest words and their shares of all its words."""
    counts = runtime.cut_lineage(
        docs.select(F.coalesce(lang_col, F.lit("")).alias("lang"), F.explode(words_of(F.col(text_col))).alias("word"))
        .groupBy("lang", "word").agg(F.count("*").alias("n")), spark, "quality/words")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top = counts.withColumn("place", place).filter(F.col("place") <= n)
    listed = F.array_sort(F.collect_list(F.struct("place", "word", (F.col("n") / F.col("total")).alias("share"))))
    return runtime.cut_lineage(
        top.join(totals, "lang").groupBy("lang").agg(listed.alias("top"))
        .select("lang", F.col("top.word").alias("common"), F.col("top.share").alias("shares")),
        spark, "quality/common")


def with_rest(shares: Column) -> Column:
    """Add what is missing to 1 as a last share."""
    return F.concat(shares, F.array(F.greatest(
        F.lit(1.0) - F.aggregate(shares, F.lit(0.0), lambda total, x: total + x), F.lit(0.0))))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares."""
    part = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    total = F.aggregate(F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x)), F.lit(0.0), lambda a, x: a + x)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def with_word_distance(counted: DataFrame, languages: DataFrame, min_words: int) -> DataFrame:
    """Replace ``words`` by ``word_distance``, how far a text's common words are from its language's shares."""
    found = F.transform("common", lambda word: (
        (F.size("words") - F.size(F.array_remove("words", word))) / F.greatest(F.size("words"), F.lit(1))))
    # A column of its own is worked out once, however often the distance refers to it.
    return (counted.join(languages, "lang", "left")
            .withColumn("found", F.when((F.col("n_words") >= min_words) & F.col("common").isNotNull(), found))
            .withColumn("word_distance", F.when(
                F.col("found").isNotNull(), js_distance(with_rest(F.col("found")), with_rest(F.col("shares")))))
            .drop("words", "common", "shares", "found"))


def quality_rules(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", min_words: int = 50, max_repeat_percent: int = 50,
                  common: int = 24, max_char_distance: float = 0.28, max_word_distance: float = 0.5,
                  min_words_for_common: int = 100) -> DataFrame:
    """One row per document: its counts, ``base_failed``, both distances and ``kept``.

    ``base_failed`` marks texts under ``min_words`` words or with more than
    ``max_repeat_percent`` percent of their words in repeated three-word
    windows.  Other texts are kept unless their characters are further than
    ``max_char_distance`` from their language or, from ``min_words_for_common``
    words on, their common words further than ``max_word_distance``.

    A null text has no words and fails.  Every language has its own histograms,
    however rare it is, and texts without a language are compared among
    themselves.  Where a language has no words, ``word_distance`` is null.
    An empty table gives an empty result.
    """
    languages = common_words(spark, docs, text_col, lang_col, common)
    counted = text_counts(docs, text_col, F.col(id_col).alias("id"), F.coalesce(lang_col, F.lit("")).alias("lang"))
    rows = runtime.cut_lineage(with_word_distance(counted, languages, min_words_for_common), spark, "quality/rows")
    sums = runtime.cut_lineage(
        rows.groupBy("lang").agg(*[F.sum(c).cast("double").alias(f"all_{c}") for c in [*CLASSES, "word_chars"]]),
        spark, "quality/classes")
    share = lambda prefix: with_rest(F.array(*[
        F.col(prefix + c) / F.greatest(F.col(f"{prefix}word_chars"), F.lit(1)) for c in CLASSES]))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    far = (F.coalesce(F.col("char_distance") > max_char_distance, F.lit(False))
           | F.coalesce(F.col("word_distance") > max_word_distance, F.lit(False)))
    return (rows.join(sums, "lang", "left")
            .withColumn("char_distance", js_distance(share(""), share("all_")))
            .select(F.col("id").alias(id_col), "n_words", "word_chars", F.col("symbols").alias("n_symbols"),
                    "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & ~far).alias("kept"),
                    "char_distance", "word_distance"))
