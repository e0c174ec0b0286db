"""SentencePiece BPE encoding and decoding with vectorised merge rounds.

A batch's distinct words are encoded together.  All their symbols lie in one
flat array; every round looks up the rank of each adjacent pair, takes the
smallest rank of each word, merges that pair wherever it occurs in the word
from the left, and compacts the array, until no pair is left.  This equals the
library's one-at-a-time merging because merges that do not touch cannot
disturb each other; touching ones that could are merged in separate rounds.

Only a vocabulary's pieces and scores are read through the ``sentencepiece``
library; encoding and decoding are done here.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pandas_udf

from civicdata import runtime
from civicdata.llm.words import in_small_batches

runtime.ship_by_value(__name__)

SPACE = "▁"
# A word with the white space before it, or white space at the end.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
NO_PAIR = np.iinfo(np.int64).max
# Distinct words whose ids a task remembers; beyond that it starts afresh.
REMEMBERED_WORDS = 1 << 19
# Characters encoded together, which bounds a task's working memory (a longer word is encoded by itself).
CHARS_AT_ONCE = 1 << 20


def one_replacement_per_byte(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


def by_length(texts: list[str]) -> Iterator[list[str]]:
    """Cut a list into groups of about ``CHARS_AT_ONCE`` characters."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= CHARS_AT_ONCE:
            yield group
            group, held = [], 0
    if group:
        yield group


class PieceModel:
    """A BPE vocabulary with byte fallback, identity normalisation and a space added in front of the text."""

    def __init__(self, path: str):
        library = sentencepiece.SentencePieceProcessor(model_file=path)
        size = library.get_piece_size()
        self.pieces = [library.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size)
                 if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        self.byte_ids = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.unknown = library.unk_id()
        scores = {self.pieces[i]: library.get_score(i) for i in plain}
        ids = {self.pieces[i]: i for i in plain}
        # Single characters that only occur inside pieces get symbols beyond the vocabulary.
        for char in sorted({c for piece in ids for c in piece} - ids.keys()):
            ids[char] = size = size + 1
        self.symbols, self.size = ids, size + 1
        worst = min(scores.values())
        self._read_pairs(scores, {p for p, s in scores.items() if s == worst} if list(scores.values()).count(worst) > 1
                         else set())
        inner = {a + b for piece in scores for a, b in zip(piece, piece[1:])}
        if any(pair[1] == SPACE != pair[0] for pair in inner):
            raise ValueError("a piece of this vocabulary reaches over a word's end")
        self.inner = np.array(sorted(ord(a) << 21 | ord(b) for a, b in inner), np.int64)
        self.chars = np.array(sorted(ord(c) for c in ids if len(c) == 1), np.int64)
        self.char_symbols = np.array([ids[chr(c)] for c in self.chars.tolist()], np.int64)
        self.bytes_of = [piece.replace(SPACE, " ").encode() for piece in self.pieces]
        self.silent = [i for i in range(len(self.pieces)) if library.is_control(i)]
        for i in range(len(self.pieces)):
            if i in self.silent:
                self.bytes_of[i] = b""
            elif library.is_unknown(i):
                self.bytes_of[i] = " ⁇ ".encode()
        for byte, i in enumerate(self.byte_ids):
            self.bytes_of[i] = bytes([byte])
        self.known: dict[str, bytes] = {}

    def _read_pairs(self, scores: dict[str, float], last: set[str]) -> None:
        """Pair table: every split of a piece into two symbols, with the piece's rank.

        ``last`` are pieces that share the worst score (runs of spaces); they
        are merged one by one when nothing else is left.
        """
        rank = {piece: r for r, piece in enumerate(sorted(scores, key=lambda p: -scores[p]))}
        pairs, self.last = {}, {}
        for piece in scores:
            for cut in range(1, len(piece)):
                left, right = piece[:cut], piece[cut:]
                if left not in self.symbols or right not in self.symbols:
                    continue
                key = self.symbols[left], self.symbols[right]
                if piece in last:
                    self.last[key] = self.symbols[piece]
                    continue
                pairs[key[0] * self.size + key[1]] = rank[piece], self.symbols[piece]
        wary = {part for piece in scores.keys() - last for part in self._parts_before_their_start(piece, rank)}
        self.wary = np.zeros(self.size, bool)
        self.wary[[self.symbols[part] for part in wary]] = True
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks, self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int64).reshape(-1, 2).T

    @staticmethod
    def _parts_before_their_start(piece: str, rank: dict[str, int]) -> Iterator[str]:
        """Worse-ranked parts of ``piece`` that are followed in it by the beginning of another occurrence.

        Where such parts stand side by side, merging one may bring about a
        better merge that takes a symbol of the next, so they merge one a round.
        """
        for start in range(len(piece) - 2):
            for end in range(start + 2, len(piece)):
                part, after = piece[start:end], piece[end:]
                if rank.get(part, -1) > rank[piece] and any(
                        part[:cut] in rank and part[cut:] in rank and after.startswith(part[:cut])
                        for cut in range(1, len(part))):
                    yield part

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rounds over the flat symbols of many words (``word`` is ascending)."""
        done = []
        while len(symbols) > 1:
            key = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            real = (self.keys[at] == key) & (word[:-1] == word[1:])
            rank = np.append(np.where(real, self.ranks[at], NO_PAIR), NO_PAIR)
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(starts, len(word)))
            least = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            # Finished words leave the array.
            open_words = least != NO_PAIR
            if not open_words.all():
                done.append((symbols[~open_words], word[~open_words]))
                symbols, word, rank, least = (x[open_words] for x in (symbols, word, rank, least))
                at = np.append(at, 0)[open_words]
                if not len(symbols):
                    break
            else:
                at = np.append(at, 0)
            best = rank == least
            # In a row of overlapping occurrences (aaaa) every second one merges, counted from its left end.
            place = np.arange(len(best))
            begin = np.maximum.accumulate(np.where(best & ~np.append(False, best[:-1]), place, 0))
            chosen = np.flatnonzero(best & ((place - begin) % 2 == 0))
            follows = np.append(False, (np.diff(chosen) == 2) & (word[chosen[1:]] == word[chosen[:-1]]))
            chosen = chosen[~(follows & self.wary[self.merged[at[chosen]]])]
            symbols = symbols.copy()
            symbols[chosen] = self.merged[at[chosen]]
            kept = np.ones(len(symbols), bool)
            kept[chosen + 1] = False
            symbols, word = symbols[kept], word[kept]
        done.append((symbols, word))
        symbols, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def merge_last(self, symbols: list[int]) -> list[int]:
        """Merge pairs of equal, worst score from the left until none is left."""
        out: list[int] = []
        for symbol in symbols:
            out.append(symbol)
            while len(out) > 1 and (joined := self.last.get((out[-2], out[-1]))) is not None:
                out[-2:] = [joined]
        return out

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as the bytes of 32-bit integers; white space is written as U+2581."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        at = np.minimum(np.searchsorted(self.chars, codes), len(self.chars) - 1)
        symbols = np.where(self.chars[at] == codes, self.char_symbols[at], self.size + codes)
        # No piece holds these two characters side by side: merges cannot cross, so the rest is a segment of its own.
        pair = (codes[:-1] << 21) | codes[1:]
        at = np.minimum(np.searchsorted(self.inner, pair), len(self.inner) - 1)
        cut = (self.inner[at] != pair) | (word[1:] != word[:-1])
        segment = np.concatenate(([0], np.cumsum(cut)))
        owner = word[np.append(True, cut)]
        symbols, segment = self.merge(symbols, segment)
        word = owner[segment]
        ends = np.cumsum(np.bincount(word, minlength=len(words))) * 4
        raw = symbols.astype(np.int32).tobytes()
        result = [raw[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
        special = symbols >= len(self.pieces)
        if self.last:
            special[:-1] |= (symbols[:-1] == self.symbols[SPACE]) & (symbols[1:] == symbols[:-1])
        for i in np.unique(word[special]).tolist():
            ids = self.merge_last(np.frombuffer(result[i], np.int32).tolist())
            ids = [y for x in ids for y in ([x] if x < len(self.pieces) else self._bytes(x))]
            result[i] = np.array(ids, np.int32).tobytes()
        return result

    def _bytes(self, symbol: int) -> list[int]:
        """Byte pieces of a character that the vocabulary lacks."""
        code = symbol - self.size if symbol >= self.size else self.chars[self.char_symbols == symbol][0]
        return self.byte_ids[list(chr(code).encode())].tolist()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, without begin or end ids."""
        result = []
        for group in by_length(texts):
            split = [WORD.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in group]
            if len(self.known) > REMEMBERED_WORDS:
                self.known = {}
            for new in by_length([word for word in set().union(*split) if word not in self.known]):
                self.known.update(zip(new, self.encode_words(new)))
            find = self.known.__getitem__
            result += [np.frombuffer(b"".join(map(find, words)), np.int32) for words in split]
        return result

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids; the space added in front is removed, and each invalid byte becomes U+FFFD."""
        codecs.register_error("one_replacement_per_byte", one_replacement_per_byte)
        # Bytes on either side of a control id do not form a character.
        breaks = np.flatnonzero(np.isin(ids, self.silent))
        parts = np.split(ids, breaks) if len(breaks) else [ids]
        text = "".join(b"".join(map(self.bytes_of.__getitem__, part.tolist())).decode(
            "utf-8", "one_replacement_per_byte") for part in parts)
        shown = ids[~np.isin(ids, self.silent)] if len(breaks) else ids
        return text[1:] if len(shown) and self.pieces[shown[0]].startswith(SPACE) else text


def encode_pieces(docs: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "piece_ids") -> DataFrame:
    """``docs`` with the text's piece ids (``array<int>``) in ``ids_col``, replacing a column of that name.

    Null and empty texts have no ids.  Whole texts are encoded, however long.
    ``model_path`` must be readable on the executors.
    """

    @arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = PieceModel(model_path)
        for texts in batches:
            found = model.encode([text or "" for text in texts.to_pylist()])
            offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*found, np.empty(0, np.int32)])))

    return in_small_batches(docs).withColumn(ids_col, ids_of(F.col(text_col)))


def decode_pieces(docs: DataFrame, model_path: str, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text of ``ids_col`` in ``text_col``, replacing a column of that name; null ids give ''."""

    @pandas_udf("string")
    def text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = PieceModel(model_path)
        for column in batches:
            yield pd.Series(["" if ids is None else model.decode(ids) for ids in column], dtype=object)

    return in_small_batches(docs).withColumn(text_col, text_of(F.col(ids_col)))
