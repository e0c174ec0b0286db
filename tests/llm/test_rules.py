"""Quality counts, licences, boilerplate lines, mixing and toxicity on small made-up texts."""

from __future__ import annotations

import random
import re
import unicodedata
import warnings
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicdata.llm.licenses import NOTICES, read_notices, scan_licenses
from civicdata.llm.line_frequency import drop_frequent_lines
from civicdata.llm.mixing import mix_documents, mix_sizes
from civicdata.llm.quality import quality_rules, text_counts, with_word_distance
from civicdata.llm.toxicity import fit_severity, labelled_sample, score_severity, train

COMMON = "the of and to in is it that was for on with as be at by this have from or".split()


def prose(rng, n):
    return " ".join(rng.choice(COMMON) if rng.random() < 0.5 else "".join(rng.choices("etaoinshr", k=7)) for _ in range(n))


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(covered))


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(3)
    texts = [prose(rng, 200) for _ in range(60)]
    texts += [None, "", "a b a b a b a b", "x y z\nx y z\n\n x y z\nx y z\r", "é # | <b> 😀 w", "one two",
              "same three words " * 40, prose(rng, 300).upper(), " ".join(f"{w}###" for w in prose(rng, 200).split())]
    docs = spark.createDataFrame([(i, t, "en", 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, words int")
    rows = {r["doc_id"]: r for r in quality_rules(spark, docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        counts = plain_counts(text)
        assert tuple(rows[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == counts
        assert rows[i]["base_failed"] == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert rows[i]["kept"] == (i < 60)
    assert quality_rules(spark, docs.limit(0)).count() == 0
    assert quality_rules(spark, docs.selectExpr("doc_id", "text", "CAST(NULL AS STRING) lang")).count() == len(texts)


def test_rare_languages_are_judged_like_common_ones(spark):
    """Made-up long words, in a language that is a tiny part of the corpus; the last text is mostly symbols."""
    rng = random.Random(5)
    clean = [" ".join("".join(rng.choices("etaoinshr", k=9)) for _ in range(80)) for _ in range(20)]
    for short in ("", " of"):
        texts = [t + short for t in [*clean, " ".join(f"{w}#########" for w in clean[0].split())]]
        rows = [(i, t, "rare") for i, t in enumerate(texts)] + [(99, "the of and to " * 60_000, "en")]
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        found = {r["doc_id"]: r for r in quality_rules(spark, docs).collect()}
        assert [found[i]["kept"] for i in range(21)] == [True] * 20 + [False]
        assert all(r["char_distance"] is not None for r in found.values())


def test_common_words_may_be_long(spark):
    """Made-up texts of a language whose common words are long; the last one holds none of them."""
    rng = random.Random(7)
    common = ["niiden", "kanssa", "ennenkuin", "sittenkin", "tämänkin", "jokaisen"]
    text = lambda share: " ".join(
        rng.choice(common) if rng.random() < share else "".join(rng.choices("aeiknstu", k=8)) for _ in range(150))
    docs = spark.createDataFrame([(i, text(0.7 if i < 30 else 0), "fi") for i in range(31)],
                                 "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in quality_rules(spark, docs).collect()}
    assert [found[i]["kept"] for i in range(31)] == [True] * 30 + [False]
    assert found[30]["word_distance"] > 0.5 > max(found[i]["word_distance"] for i in range(30))


def test_common_words_are_counted_once_per_text(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en")], "doc_id long, text string, lang string")
    languages = spark.createDataFrame([("en", ["the", "of"], [0.4, 0.1])],
                                      "lang string, common array<string>, shares array<double>")
    found = with_word_distance(text_counts(docs, "text", *map(F.col, ("doc_id", "lang"))), languages, min_words=5)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("array_remove(") == 1
    assert 0 < found.first()["word_distance"] < 0.3


def test_character_classes(spark):
    """Made-up texts of several scripts."""
    texts = ["Plain words, AND loud ones: 42 #1", "Привет Мир ٣ ½", "漢字 ǅ ʰ ß É é 𝐀", "a", " \t\n", "", None, "$<|>\x85x"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in text_counts(docs, "text", F.col("doc_id")).collect():
        kinds = [unicodedata.category(c) for c in texts[row["doc_id"]] or ""]
        upper = kinds.count("Lu")
        assert (row["upper"], row["lower"], row["digits"]) == (
            upper, sum(k[0] == "L" for k in kinds) - upper, sum(k[0] == "N" for k in kinds))


def test_licence_words_end_at_ascii_signs_only(spark):
    letters = "aZ09\u0080\u00a0é😀\uffff\U0010ffff"
    signs = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
    docs = spark.createDataFrame([(0, letters), (1, signs), (2, "a" + "a".join(signs) + "a"), (3, None), (4, "K İ")],
                                 "doc_id long, text string")
    found = scan_licenses(spark, docs)
    assert {r["doc_id"]: r["n_words"] for r in found.collect()} == {0: 1, 1: 0, 2: len(signs) + 1, 3: 0, 4: 2}
    # A class of separators, negated, would compare every letter with all of them.
    assert "[^" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_licenses(spark):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    texts = [None, "", "Released under the MIT License.", "Licensed under the Apache License, Version 2.0.",
             "under the mit license cc by-nc, CC BY NC under The MIT license", "under the mİt license", "cc by",
             "This work is licensed under the GNU General Public License, version 3.",
             "licence of the public general gnu version", "words and more words", "x " * 3000 + "CC BY-NC 4.0"]
    docs = spark.createDataFrame([(i, t, "c") for i, t in enumerate(texts)], "doc_id long, text string, places string")
    rows = {r["doc_id"]: r for r in scan_licenses(spark, docs).collect()}
    for i, text in enumerate(texts):
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        found = sorted((at, label) for p, label in phrases.items() for at in range(len(words))
                       if words[at:at + len(p.split())] == p.split())
        row = rows[i]
        assert (row["n_words"], row["n_base"], row["base_labels"]) == (
            len(words), len(found), ",".join(sorted({x[1] for x in found})))
        assert (row["first_word"], row["last_word"]) == ((found[0][0], found[-1][0]) if found else (None, None))
        assert set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(","))
        assert 0 <= row["score"] <= 1
    assert rows[7]["labels"] == "gpl-3" and rows[8]["labels"] == "" == rows[9]["labels"]
    assert scan_licenses(spark, docs.limit(0)).count() == 0


def test_a_text_with_many_notices_has_all_their_labels(spark):
    one_each = " and ".join(NOTICES[i][2] for i in (0, 3, 5, 6))
    texts = [" and ".join(text for _, _, text in NOTICES), one_each,
             *["this work is licensed under the gnu general public version 3"] * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r["labels"] for r in scan_licenses(spark, docs).collect()}
    assert rows[0] == ",".join(sorted({label for label, _, _ in NOTICES}))
    assert rows[1] == "bsd,gpl-3,mit,mpl-2" and rows[2] == ""


def found_everywhere(words, notices, rare_words):
    """Labels of the notices that stand anywhere in ``words``, by trying every place."""
    labels = set()
    for label, key, text in notices:
        text, key = text.split(), key.split()
        key_at = next(i for i in range(len(text)) if text[i:i + len(key)] == key)
        rare = rare_words(text)
        for start in range(-len(text), len(words)):
            if words[max(start + key_at, 0):max(start + key_at, 0) + len(key)] != key:
                continue
            here = [0 <= start + i < len(words) and words[start + i] == w for i, w in enumerate(text)]
            votes = sum(hit for hit, w in zip(here, text) if w in rare)
            if all(here[key_at:key_at + len(key)]) and sum(here) >= 0.8 * len(text) and votes >= 2:
                labels.add(label)
    return labels


def test_notices_equal_those_found_by_trying_every_place(spark, scratch_dir):
    """Made-up notices, with words replaced, left out or cut off."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)]
    notices = []
    for i in range(200):
        text = rng.choices(vocabulary, k=rng.randrange(4, 25))
        at = rng.randrange(len(text) - 2)
        notices.append((f"label{i:03}", " ".join(text[at:at + 2]), " ".join(text)))
    texts = []
    for i in range(150):
        words = []
        for _ in range(3):
            notice = rng.choice(notices)[2].split()
            for _ in range(rng.randrange(4)):
                notice[rng.randrange(len(notice))] = rng.choice(vocabulary)
            words += rng.choices(vocabulary, k=rng.randrange(5)) + notice[rng.randrange(2):]
        texts.append(words)
    spark.createDataFrame([(label, key.upper(), text.replace(" ", ", ")) for label, key, text in notices] * 2,
                          "label string, key_phrase string, text string").write.parquet(f"{scratch_dir}/notices")
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    found = scan_licenses(spark, docs, notices=read_notices(spark, f"{scratch_dir}/notices"))
    often = Counter(w for words in texts for w in set(words))
    rare_words = lambda text: sorted(set(text), key=lambda w: (often[w], w))[:4]
    wanted = {i: ",".join(sorted(found_everywhere(words, notices, rare_words))) for i, words in enumerate(texts)}
    assert {r["doc_id"]: r["labels"] for r in found.collect()} == wanted
    assert sum(map(bool, wanted.values())) > 50


def test_a_notice_must_hold_its_key_phrase(spark):
    with pytest.raises(ValueError):
        scan_licenses(spark, spark.createDataFrame([(1, "a")], "doc_id long, text string"), notices=[("x", "b", "a c")])


def test_boilerplate_is_relative_to_the_site(spark):
    rows = [(i, f"Menu \nstory {i}\n\nend {i}", "a", "k") for i in range(20)]
    rows += [(100 + i, f"story {i}\nMenu", "b", "k") if i == 0 else (100 + i, f"tale {i}", "b", "k") for i in range(20)]
    rows += [(200 + i, "one page\ncopied often", "c", "k") for i in range(30)] + [(300, None, None, None), (301, "x", None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, key string")
    found = drop_frequent_lines(spark, docs, ratio=0.5, dropped_col="dropped")
    assert found.columns == [*docs.columns, "dropped"]
    by_id = {r["doc_id"]: r for r in found.collect()}
    assert len(by_id) == len(rows)
    for doc_id, text, source, key in rows:
        assert by_id[doc_id]["text"] == (text.removeprefix("Menu \n") if source == "a" else text)
        assert by_id[doc_id]["dropped"] == (source == "a") and by_id[doc_id]["key"] == key
    assert drop_frequent_lines(spark, docs.limit(0)).count() == 0


def test_versions_of_an_article_are_not_boilerplate(spark):
    """Made-up pages: a third of the site is one article with a few words changed, and all pages share a footer."""
    rng = random.Random(8)
    article, footer = [prose(rng, 20) for _ in range(6)], "All rights reserved by the site and its authors"
    texts = []
    for i in range(90):
        lines = list(article) if i % 3 == 0 else [prose(rng, 20) for _ in range(6)]
        changed = rng.randrange(6)
        lines[changed] = " ".join([f"edit{i}", *lines[changed].split()[1:]])
        texts.append("\n".join(lines))
    docs = spark.createDataFrame([(i, f"{t}\n{footer}", "a") for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string")
    assert {r["doc_id"]: r["text"] for r in drop_frequent_lines(spark, docs).collect()} == dict(enumerate(texts))


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    share = {"a": 2000, "b": 300, "é": 600, "Z": 100, None: 500, "": 3}
    rows = [(i, "w " * rng.randint(0, 60), s) for i, s in enumerate(s for s, n in share.items() for _ in range(n))]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, copies int")
    found = mix_sizes(spark, docs).collect()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, full = {}, set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        level = left / sum(weight[s] for s in sizes if s not in full)
        over = {s for s in sizes if s not in full and weight[s] * level > 2 * sizes[s]}
        if not over:
            break
        full |= over
    target = {s: 2.0 * sizes[s] if s in full else weight[s] * level for s in sizes}
    taken, source_of = Counter(), {i: s for i, _, s in rows}
    for r in found:
        source = source_of[r["doc_id"]]
        taken[source] += r["taken"]
        assert r["source_size"] == sizes[source] and r["target"] == pytest.approx(target[source])
        assert r["taken"] <= 2 * r["size"]
    assert all(abs(taken[s] - target[s]) <= 60 for s in sizes)
    assert {(r["doc_id"], r["taken"]) for r in mix_sizes(spark, docs.repartition(7)).collect()} == {
        (r["doc_id"], r["taken"]) for r in found}
    mixed = mix_documents(spark, docs)
    assert mixed.columns == docs.columns
    assert mixed.selectExpr("sum(size(split(trim(text), ' ')) * int(trim(text) <> ''))").first()[0] == sum(taken.values())
    assert mix_sizes(spark, docs.limit(0)).count() == 0


def abusive(rng, n):
    """Made-up insults: forms of two invented stems."""
    words = prose(rng, 80).split()
    for _ in range(n):
        words[rng.randrange(80)] = rng.choice(["grumpf", "zwotz"]) + "".join(rng.choices("aeiou", k=3))
    return " ".join(words)


def test_severity_is_ordered_and_generalises(spark):
    rng = random.Random(6)
    rows = [(i, abusive(rng, 1 + i % 6) if i % 3 == 0 else prose(rng, 80), int(i % 3 == 0)) for i in range(900)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:600]] + [(5, None), (None, 1)], "doc_id long, toxic int")
    model = train(spark, docs, labels)
    assert (np.diff(model.thresholds) > 0).all()
    found = {r["doc_id"]: r["severity"] for r in score_severity(docs, model).collect()}
    held_out = [(found[i] >= 0.8) == bool(toxic) for i, _, toxic in rows[600:]]
    assert np.mean(held_out) > 0.97
    mild, severe = (np.mean([found[i] for i, _, t in rows[600:] if t and i % 6 == k]) for k in (0, 3))
    assert severe > mild
    odd = spark.createDataFrame([(1, None, 1.0), (2, "", 1.0)], "doc_id long, text string, severity double")
    assert all(r["severity"] < 0.8 for r in score_severity(odd, model).collect())
    assert fit_severity([], np.array([])).severity(np.zeros(1)).max() < 1e-9


def test_features_that_insults_share_are_chosen_once_a_text(spark):
    """Made-up insults with a common beginning, several in each text."""
    texts = ["you insulter, insulting insults everywhere"] * 40 + ["a calm and friendly text"] * 40
    with warnings.catch_warnings():
        warnings.simplefilter("error")
        model = fit_severity(texts, np.repeat([1, 0], 40))
    assert model.weights["insul*"] > 0
    # One id has two texts and one has both labels; neither adds rows beyond the limit.
    docs = spark.createDataFrame([(1, "b"), (1, "a"), (2, "c"), (3, None), (4, "d")], "id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 1), (2, 0), (3, 0), (4, None)], "id long, toxic int")
    sample = labelled_sample(spark, docs, labels, "id", "text", "toxic", 2)
    assert sample.values.tolist() == [[1, 1, "a"], [2, 0, "c"], [2, 1, "c"], [3, 0, None]]
