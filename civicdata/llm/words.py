"""Column helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
# The two characters outside ASCII whose lower-case form begins with an ASCII letter.
LOWERED_INTO_ASCII = ("K", "İ")
TEXTS_PER_BATCH = 1000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(text: Column) -> Column:
    """Number of words as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words_of(text: Column, pattern: str = WORD) -> Column:
    """The text's words in order; an empty array for null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.array().cast("array<string>"))


def lower_ascii(text: Column) -> Column:
    """Text with A-Z lower-cased; other characters never turn into ASCII letters."""
    strange = text.contains(LOWERED_INTO_ASCII[0]) | text.contains(LOWERED_INTO_ASCII[1])
    return F.when(strange, F.translate(text, UPPER, LOWER)).otherwise(F.lower(text))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, whose session from now on sends at most ``TEXTS_PER_BATCH`` rows at a time to Python.

    Rows hold whole documents, and a batch is held in memory several times over.
    """
    conf, key = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(key)) <= TEXTS_PER_BATCH:
        conf.set(key, str(TEXTS_PER_BATCH))
    return df
