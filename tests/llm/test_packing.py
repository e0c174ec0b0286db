"""Packed sequences: the library's ids, no gaps, no overlaps and hardly any room left."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from civicdata.llm.packing import WordTokenizer, join_sequences, pack_documents, plan_slots

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PARTS = ["a", "B", "ß", "É", "J̌", "̌", " ", " ", " ", "  ", "\n", "\t", "'s", "'S", "'", '"', ".", ",", "1", "２",
         "<|endoftext|>", "<|startoftext|>", "日本", "İ", "K", "Σ", "don't", "…", "-", "\x1c", "\x85", "😀", "ª", "word"]


def test_ids_equal_the_librarys():
    rng = random.Random(1)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(20_000)] + ["", "Long word, " * 50_000]
    ids, counts = WordTokenizer(PATH).encode(pa.array(texts))
    library = tokenizers.Tokenizer.from_file(PATH)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


def one_at_a_time(lengths, capacity):
    """Best fit over single pieces, longest first."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= n]
        room = min(fitting) if fitting else capacity
        if fitting:
            rooms.remove(room)
        rooms.append(room - n)
    return len(rooms)


@pytest.mark.parametrize("seed", range(8))
def test_plan_equals_best_fit_of_single_pieces(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 64, 100])
    lengths = [min(capacity, int(rng.expovariate(3 / capacity)) + 1) for _ in range(rng.randint(1, 500))]
    counts = {n: lengths.count(n) for n in set(lengths)}
    taken, ranks = {}, {n: [] for n in counts}
    for length, first, sequence, each, offset in plan_slots(counts, capacity).itertuples(index=False):
        later = [f for n, f, *_ in plan_slots(counts, capacity).itertuples(index=False) if n == length and f > first]
        for rank in range(first, min(later, default=counts[length])):
            place = sequence + (rank - first) // each
            taken.setdefault(place, []).append((offset + (rank - first) % each * length, length))
            ranks[length].append(rank)
    assert all(sorted(found) == list(range(counts[n])) for n, found in ranks.items())
    for places in taken.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= capacity
    assert len(taken) == one_at_a_time(lengths, capacity)


def test_documents_come_back_from_the_sequences(spark):
    rng = random.Random(2)
    texts = [None, "", "word " * 1000, *("w " * rng.randint(0, 90) for _ in range(300)), *["same words here"] * 200]
    docs = spark.createDataFrame([(i if i != 5 else None, t, "x") for i, t in enumerate(texts)] + [(7, "w", "x")],
                                 "doc_id long, text string, length string").repartition(5)
    packed = pack_documents(spark, docs, PATH, end_id=1, capacity=64).cache()
    sequences = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in join_sequences(packed).collect()}
    assert all(len(ids) <= 64 for ids in sequences.values())
    total = sum(map(len, sequences.values()))
    assert total == packed.agg({"length": "sum"}).first()[0] and len(sequences) <= total / 64 * 1.02 + 1
    library, found = tokenizers.Tokenizer.from_file(PATH), {}
    for r in packed.orderBy("doc_id", "piece").collect():
        ids = sequences[r["sequence_id"]][r["offset"]: r["offset"] + r["length"]]
        assert ids.tobytes() == bytes(r["ids"]) and r["start"] == 64 * r["piece"]
        found.setdefault(r["doc_id"], []).extend(ids.tolist())
    for i, text in enumerate(texts):
        if i not in (5, 7):
            assert found[i] == library.encode(text or "", add_special_tokens=False).ids + [1]
    assert pack_documents(spark, docs.limit(0), PATH, end_id=1).count() == 0
