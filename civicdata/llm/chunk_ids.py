"""Token ids of many texts, with each distinct stretch of text encoded once.

Tokenizers split texts at white space before they merge anything, and most
stretches between spaces occur again and again.  Texts are therefore cut into
*chunks*, each distinct chunk is encoded once, and the ids of the texts are
gathered from those of the chunks with array operations.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from civicdata import runtime

runtime.ship_by_value(__name__)

# The ids of an array of texts, joined, and how many each text has.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
# Texts that the library encodes in one call; its results are many times larger than the ids.
TEXTS_AT_ONCE = 1024
# Distinct chunks that a task remembers; beyond that it starts afresh.
REMEMBERED_CHUNKS = 1 << 20


def pick(values: np.ndarray, counts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs number ``chosen`` of ``values``, one after the other, and their lengths.

    Run ``i`` has ``counts[i]`` values and follows run ``i - 1``.
    """
    starts, lengths = (np.cumsum(counts) - counts)[chosen], counts[chosen]
    shift = starts - (np.cumsum(lengths) - lengths)
    return values[np.arange(int(lengths.sum())) + np.repeat(shift, lengths)], lengths


def run_sums(values: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Sum of ``values[borders[i]: borders[i + 1]]`` for every ``i``; empty runs give 0."""
    total = np.append(0, np.cumsum(values))
    return total[borders[1:]] - total[borders[:-1]]


class ChunkIds:
    """Ids of chunks; ``encode`` gives the ids of new distinct chunks, joined, and how many each has."""

    def __init__(self, encode: Encoder):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.ids, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)

    def __call__(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all chunks, joined, and how many each has."""
        coded = chunks.dictionary_encode()
        if len(self.known) > REMEMBERED_CHUNKS:
            self.forget()
        # A batch has fewer distinct chunks than all batches before it, so these are looked up among its own.
        found = pc.index_in(self.known, value_set=coded.dictionary)
        place = np.full(len(coded.dictionary), -1, np.int64)
        place[found.drop_null().to_numpy()] = np.flatnonzero(found.is_valid().to_numpy(zero_copy_only=False))
        new = coded.dictionary.filter(pa.array(place < 0))
        if len(new):
            place[place < 0] = len(self.known) + np.arange(len(new))
            ids, counts = self.encode(new)
            self.known = pa.concat_arrays([self.known, new])
            self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])
        return pick(self.ids, self.counts, place[coded.indices.to_numpy(zero_copy_only=False)])


def split_marks(chunks: pa.Array, pattern: str, fold: Callable[[pa.Array], pa.Array], encode_words: Encoder,
                encode_others: Encoder) -> tuple[np.ndarray, np.ndarray]:
    """Encode chunks that are a ``word`` with ``marks`` behind it, both groups of ``pattern``, by their distinct parts.

    Chunks that do not match, and the marks, go through ``encode_others`` as they are.
    """
    found = pc.extract_regex(chunks, pattern)
    plain = found.is_valid()
    found, others = found.filter(plain), chunks.filter(pc.invert(plain))
    words = fold(pc.struct_field(found, "word")).dictionary_encode()
    marks = pc.struct_field(found, "marks").dictionary_encode()
    word_ids, word_counts = encode_words(words.dictionary)
    other_ids, other_counts = encode_others(pa.concat_arrays([pa.array([""]), marks.dictionary, others]))
    # Each chunk is a word and its marks, or something else and nothing.
    nothing, first_mark = len(word_counts), len(word_counts) + 1
    parts = np.full((len(chunks), 2), nothing)
    plain = plain.to_numpy(zero_copy_only=False)
    parts[plain, 0] = words.indices.to_numpy(zero_copy_only=False)
    parts[plain, 1] = first_mark + marks.indices.to_numpy(zero_copy_only=False)
    parts[~plain, 0] = first_mark + len(marks.dictionary) + np.arange(len(others))
    ids, counts = pick(np.concatenate([word_ids, other_ids]), np.concatenate([word_counts, other_counts]), parts.ravel())
    return ids, counts.reshape(-1, 2).sum(axis=1)


def library_ids(tokenizer: tokenizers.Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The library's ids of all texts, joined, and how many each has; a bounded number of texts is held encoded."""
    ids = []
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        found = tokenizer.encode_batch_fast(texts[at: at + TEXTS_AT_ONCE], add_special_tokens=False)
        ids += [np.array(each.ids, np.uint32) for each in found]
    return np.concatenate([np.empty(0, np.uint32), *ids]), np.fromiter(map(len, ids), np.int64, len(ids))
