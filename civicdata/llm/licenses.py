"""Licence scan with a positional index of rare template words.

Known licence notices are templates, given as data.  The corpus tells how rare each of their
words is, and every template is indexed by its rarest ones.  A text is looked
up by every indexed word it holds: each occurrence proposes where a template
would begin, and places proposed by several words at their right distances are
compared with the template.  A notice is reported if enough of
its words stand in place and its mandatory key phrase is there in full.

Plain phrases are also looked for; every place where one stands counts.
All of it runs in Spark's own expressions.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicdata.llm.words import LOWER, UPPER, lower_ascii, words_of

# Words of lower-case text: ASCII letters and digits, and all characters beyond ASCII.  The class says what
# belongs to a word, letters first, so that most characters are settled by its first range.
WORD = "[a-z0-9\u0080-\U0010FFFF]+"

# Phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Licence notices: label, mandatory key phrase, text of the notice.
NOTICES = [
    ("mit", "permission is hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files"),
    ("mit", "mit license", "released under the mit license"),
    ("apache-2", "apache license version 2", "licensed under the apache license version 2 0"),
    ("gpl-3", "gnu general public license version 3",
     "this work is licensed under the gnu general public license version 3"),
    ("gpl-3", "gnu general public license",
     "it under the terms of the gnu general public license as published by the free software foundation either "
     "version 3 of the license"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted provided that the "
     "following conditions are met"),
    ("mpl-2", "mozilla public license",
     "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "attribution noncommercial",
     "this work is licensed under a creative commons attribution noncommercial 4 0 international license"),
]


PLACES = "struct<template: int, at: int>"
TEMPLATE = "struct<label: string, words: array<string>, key: array<string>, key_at: int, rare: array<struct<word: string, at: int>>>"


def constant(value: object, kind: str) -> Column:
    """A nested constant.  It is one value in the query's plan, however many notices it holds."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def strings(values: Sequence[str]) -> Column:
    return constant(list(values), "array<string>")


def split_words(text: str) -> list[str]:
    """The words of a notice, as they are taken from the texts."""
    return re.findall(WORD, text.translate(str.maketrans(UPPER, LOWER)))


def read_notices(spark: SparkSession, path: str) -> list[tuple[str, str, str]]:
    """Notices from a Parquet table with the columns ``label``, ``key_phrase`` and ``text``."""
    rows = spark.read.parquet(path).select("label", "key_phrase", "text").distinct()
    return sorted(map(tuple, rows.collect()))


def rarity(words: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """Inverse document frequency over all texts of every word in ``vocabulary``."""
    row = words.select(F.explode(F.array_intersect("words", strings(vocabulary))).alias("word")).groupBy("word").count()
    found, total = {r["word"]: r["count"] for r in row.collect()}, words.count()
    return {w: math.log((1 + total) / (1 + found.get(w, 0))) for w in vocabulary}


def index_notices(notices: Sequence[tuple[str, str, str]], idf: dict[str, float],
                  words_each: int) -> tuple[list[dict], dict[str, list[dict]]]:
    """The templates, and where each of their rarest words stands: ``word -> (template, position)``."""
    templates, postings = [], {}
    for number, (label, key, text) in enumerate(notices):
        words, key = split_words(text), split_words(key)
        key_at = next((i for i in range(len(words)) if words[i:i + len(key)] == key), None)
        if not key or key_at is None:
            raise ValueError(f"the notice of {label!r} does not hold its key phrase")
        rare = sorted(set(words), key=lambda w: (-idf[w], w))[:words_each]
        places = [{"word": w, "at": at} for at, w in enumerate(words) if w in rare]
        for place in places:
            postings.setdefault(place["word"], []).append({"template": number, "at": place["at"]})
        templates.append({"label": label, "words": words, "key": key, "key_at": key_at, "rare": places})
    return templates, postings


def in_place(start: Column, expected: Column) -> Column:
    """How many of the ``expected`` words stand in a row from ``start`` on."""
    return F.size(F.filter(expected, lambda w, i: F.coalesce(F.get("words", start + i) == w, F.lit(False))))


def stands_at(start: Column, phrase: list[str]) -> Column:
    return in_place(start, strings(phrase)) == len(phrase)


def scan_licenses(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  notices: Sequence[tuple[str, str, str]] = tuple(NOTICES), words_each: int = 4, min_votes: int = 2,
                  min_share: float = 0.8) -> DataFrame:
    """Licences named in every text.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number of places
    where one of ``PHRASES`` stands and the smallest and largest of them;
    ``base_labels``; ``labels``, which adds the notices found through the index;
    ``score``, the best share of a notice's words in place (1 for a phrase, 0 if
    nothing is found).

    ``notices`` lists label, key phrase and text of each known notice (see
    :func:`read_notices`).  One is found where ``min_votes`` of its ``words_each``
    rarest words stand at their distances, ``min_share`` of all its words are in
    place, and its key phrase is there in full.
    Null and empty texts have no words and no labels.
    """
    words = docs.select(F.col(id_col).alias("id"), words_of(lower_ascii(F.col(text_col)), WORD).alias("words"))
    idf = rarity(words, sorted({w for _, _, text in notices for w in split_words(text)}))
    templates, postings = index_notices(notices, idf, words_each)
    phrases = [(p.split(), label) for p, label in PHRASES.items()]
    noted = sorted({*postings, *(max(p, key=lambda w: idf.get(w, 0)) for p, _ in phrases)})

    # Most texts hold no such word and are done here.
    places = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                      lambda x: x["word"].isin(noted))
    found = words.withColumn("places", F.when(F.arrays_overlap("words", strings(noted)), places))

    def phrase_places(phrase: list[str], label: str) -> Column:
        rarest = max(phrase, key=lambda w: idf.get(w, 0))
        before = phrase.index(rarest)
        starts = F.filter("places", lambda x: (x["word"] == rarest) & stands_at(x["at"] - before, phrase))
        return F.transform(starts, lambda x: F.struct((x["at"] - before).alias("at"), F.lit(label).alias("label")))

    found = found.withColumn("base", F.array_sort(F.flatten(F.array(*[phrase_places(*p) for p in phrases]))))
    index, known = constant(postings, f"map<string, array<{PLACES}>>"), constant(templates, f"array<{TEMPLATE}>")
    proposed = F.flatten(F.transform("places", lambda x: F.transform(
        F.coalesce(F.try_element_at(index, x["word"]), F.array().cast(f"array<{PLACES}>")),
        lambda e: F.struct(F.get(known, e["template"]).alias("notice"), (x["at"] - e["at"]).alias("start")))))

    def verified(c: Column) -> Column:
        notice, start = c["notice"], c["start"]
        votes = F.size(F.filter(notice["rare"], lambda e: F.coalesce(
            F.get("words", start + e["at"]) == e["word"], F.lit(False))))
        return (votes >= min_votes) & (in_place(start + notice["key_at"], notice["key"]) == F.size(notice["key"]))

    def rated(c: Column) -> Column:
        share = in_place(c["start"], c["notice"]["words"]) / F.size(c["notice"]["words"])
        return F.struct(c["notice"]["label"].alias("label"), share.alias("share"))

    found = found.withColumn("notices", F.filter(
        F.transform(F.filter(proposed, verified), rated), lambda c: c["share"] >= min_share))
    listed = lambda labels: F.coalesce(F.array_join(F.array_sort(F.array_distinct(labels)), ","), F.lit(""))
    none = F.array().cast("array<string>")
    base, extra = F.coalesce("base.label", none), F.coalesce("notices.label", none)
    return found.select(
        F.col("id").alias(id_col), F.size("words").cast("long").alias("n_words"),
        F.coalesce(F.array_size("base"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min("base.at").cast("long").alias("first_word"), F.array_max("base.at").cast("long").alias("last_word"),
        listed(base).alias("base_labels"), listed(F.concat(base, extra)).alias("labels"),
        F.when(F.array_size("base") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0)))
        .alias("score"))
