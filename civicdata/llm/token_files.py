"""Token-id files compressed with Re-Pair grammars.

Documents are tokenised, ended with an end id and stored in id order in shards
of a bounded number of tokens.  Each shard has its own grammar: the most
frequent pairs of neighbouring ids are replaced by new symbols, then pairs of
the result, and so on, until no pair is frequent.  Pairs never reach over a
document's end, so any document can be decoded by itself.

A store is a Parquet dataset with one row per shard:

``shard``
    place of the shard in the id order
``doc_ids``, ``doc_symbols``, ``doc_tokens``
    the shard's documents, how many symbols and how many tokens each has
``rules``
    two little-endian 32-bit symbols per rule; rule ``r`` stands for symbol ``first_rule + r``
``lengths``
    how many tokens each rule expands to, as 32-bit integers
``symbols``
    the shard's symbols, 32-bit, document after document
``first_rule``
    the smallest symbol that is not a token id
``tokens``
    number of tokens in the shard
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import count as count_up

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers.normalizers import ByteLevel as ByteLevelText
from tokenizers.pre_tokenizers import ByteLevel

from civicdata import runtime
from civicdata.llm.chunk_ids import ChunkIds, library_ids, run_sums, split_marks
from civicdata.llm.words import in_small_batches

runtime.ship_by_value(__name__)

# Cuts lie before spaces that follow no white space: a byte-level tokenizer splits there anyway.
CHUNK = re.compile(r" *[^ ]+(?:(?<=\s) +[^ ]*)*| +")
# White space of any kind before a space; texts without it can be cut at every space.
SPACES = r"\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
SPACE_AFTER_SPACE = f"[{SPACES}] "
# Line ends that stand alone between other characters are tokens of their own; these are the others.
LINE_END_NEAR_SPACE = rf"(?:^|[{SPACES}])\n|\n(?:$|[{SPACES}])"
# A word of plain letters and the space before it, if any, with punctuation behind: the tokenizer always splits the two.
LETTERS_AND_MARKS = r"^(?P<word> ?[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-/:-@\[-`{-~]*)$"
# The characters of such words and the line ends between them.
WORD_CHARACTERS = "\n " + "".join(c for c in map(chr, range(0x41, 0x100)) if c.isalpha())
WORDS_A_LINE = 64
STORE = ("shard long, doc_ids array<long>, doc_symbols binary, doc_tokens binary, rules binary, lengths binary, "
         "symbols binary, first_rule long, tokens long")


class ChunkTokenizer:
    """A byte-level tokenizer that encodes each distinct chunk once.

    Texts that hold an added token (such as an end mark) are encoded whole, as the
    token also decides how the text around it is split.
    """

    def __init__(self, path: str):
        # Spark runs a task on every core, so the library's own threads would only compete for them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = tokenizers.Tokenizer.from_file(path)
        self.added = [token.content for token in self.library.get_added_tokens_decoder().values()]
        self.size = self.library.get_vocab_size(with_added_tokens=True)
        split = self.library.pre_tokenizer
        ready = (self.library.normalizer is None and isinstance(split, ByteLevel)
                 and split.use_regex and not split.add_prefix_space)
        # A word is found with several marks behind it, so words are remembered, too.
        self.words = ChunkIds(self.encode_ready_words if ready else self.encode_words)
        self.chunks = ChunkIds(self.encode_chunks)

    @cached_property
    def width(self) -> np.ndarray:
        """Bytes that each token stands for; a byte-level token is written with one character for each."""
        width = np.zeros(self.size, np.int64)
        for token, number in self.library.get_vocab(with_added_tokens=True).items():
            width[number] = len(token)
        return width

    def encode_ready_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words with the tokenizer's model alone.

        For a tokenizer that changes no text and splits it by the byte-level rule, a word is already what
        its model gets, but for the way bytes are written.  Splitting takes longer than the model.
        """
        written = {ord(c): ByteLevelText().normalize_str(c) for c in WORD_CHARACTERS}
        texts = "\n".join(words.to_numpy(zero_copy_only=False)).translate(written).split(written[ord("\n")])
        tokenize, ids, counts = self.library.model.tokenize, [], []
        for text in texts:
            found = tokenize(text)
            ids += [token.id for token in found]
            counts.append(len(found))
        return np.array(ids, np.uint32), np.array(counts, np.int64)

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words by the line, one call for many.

        Each begins with a space, or follows a line end that is left out again, so all split at the same places.
        """
        spaced = pc.starts_with(words, " ")
        texts = pc.if_else(spaced, words, pc.binary_join_element_wise("\n", words, "")).to_pylist()
        ids, _ = library_ids(self.library, ["".join(texts[i: i + WORDS_A_LINE]) for i in range(0, len(texts), WORDS_A_LINE)])
        added = ~spaced.to_numpy(zero_copy_only=False)
        reach = np.cumsum(self.width[ids])
        ends = np.cumsum(pc.binary_length(words).to_numpy(zero_copy_only=False) + added)
        last = np.searchsorted(reach, ends)
        first = np.append(0, last[:-1] + 1)[:len(last)]
        if not (np.array_equal(reach[last], ends) and (self.width[ids[first[added]]] == 1).all()):
            raise ValueError("the tokenizer joins words across white space")
        return np.delete(ids, first[added]), last - first + 1 - added

    def encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return split_marks(chunks, LETTERS_AND_MARKS, lambda words: words, self.words,
                           lambda others: library_ids(self.library, others.to_numpy(zero_copy_only=False).tolist()))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text."""
        column = pa.array(texts, pa.string())
        special = np.zeros(len(texts), bool)
        for token in self.added:
            special |= pc.match_substring(column, token).to_numpy(zero_copy_only=False)
        spaced = pc.match_substring_regex(column, SPACE_AFTER_SPACE).to_numpy(zero_copy_only=False) & ~special
        plain = ~(special | spaced)
        lines = plain & ~pc.match_substring_regex(column, LINE_END_NEAR_SPACE).to_numpy(zero_copy_only=False)
        found: list[np.ndarray] = [np.empty(0, np.uint32)] * len(texts)
        groups = [(chosen, *self._cut_at_spaces(column.filter(pa.array(chosen)), own_line_ends))
                  for chosen, own_line_ends in ((lines, True), (plain & ~lines, False)) if chosen.any()]
        if spaced.any():
            split = [CHUNK.findall(texts[i]) for i in np.flatnonzero(spaced)]
            groups.append((spaced, pa.array([chunk for chunks in split for chunk in chunks], pa.string()),
                           np.append(0, np.cumsum([len(chunks) for chunks in split]))))
        for chosen, chunks, borders in groups:
            ids, counts = self.chunks(chunks)
            ends = np.cumsum(run_sums(counts, borders))
            for i, part in zip(np.flatnonzero(chosen), np.split(ids, ends[:-1])):
                found[i] = part
        for i in np.flatnonzero(special):
            found[i] = np.array(self.library.encode(texts[i], add_special_tokens=False).ids, np.uint32)
        return found

    @staticmethod
    def _cut_at_spaces(texts: pa.Array, own_line_ends: bool) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Chunks of all texts, with the space before them where there is one, and where each text's chunks begin.

        With ``own_line_ends`` line ends are chunks by themselves.
        """
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " \n ") if own_line_ends else texts, " ")
        coded, borders = split.flatten().dictionary_encode(), split.offsets.to_numpy()
        number, distinct = coded.indices.to_numpy(), coded.dictionary
        unspaced = np.zeros(len(number) + 1, bool)
        unspaced[borders[:-1]] = True
        if own_line_ends:
            line_end = number == pc.index(distinct, "\n").as_py()
            unspaced[:-1] |= line_end
            unspaced[1:] |= line_end
        # Spaces are put before distinct chunks, not before each of them.
        number = number * 2 + unspaced[:-1]
        occurs = np.zeros(2 * len(distinct), bool)
        occurs[number] = True
        form, number = np.flatnonzero(occurs), (np.cumsum(occurs) - 1)[number]
        before = pa.DictionaryArray.from_arrays(pa.array((form % 2).astype(np.int8)), [" ", ""]).cast(pa.string())
        forms = pc.binary_join_element_wise(before, distinct.take(pa.array(form // 2)), "")
        return pa.DictionaryArray.from_arrays(pa.array(number), forms), borders


def sort_pairs(left: np.ndarray, right: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Order of the pairs, the sorted pairs as ``left << bits | right``, and ``bits``."""
    bits, places = size.bit_length(), len(left).bit_length()
    if 2 * bits + places > 63:
        pairs = left.astype(np.int64) << 32 | right
        order = np.argsort(pairs)
        return order, pairs[order], 32
    # Sorting numbers that end in their place is several times faster than sorting places by number.
    packed = left.astype(np.int64)
    packed <<= bits
    packed |= right
    packed <<= places
    packed |= np.arange(len(left))
    packed.sort()
    order = packed & ((1 << places) - 1)
    packed >>= places
    return order, packed, bits


def compress(symbols: np.ndarray, ends: np.ndarray, first_rule: int, min_count: int,
             max_rounds: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair ``symbols``: the shorter sequence, its place in the old one, and the rules.

    ``ends`` marks symbols that end a document; no pair begins there.  Each
    round replaces all pairs that occur ``min_count`` times or more; where two
    such pairs overlap the more frequent one wins, then the left one.  Rounds go
    on until no pair is frequent, or up to ``max_rounds``.

    A pair that is rare stays rare, so later rounds count only pairs that were
    frequent and pairs with a new symbol.
    """
    rules, size = [np.empty((0, 2), np.int64)], first_rule
    symbols, ends = symbols.astype(np.int32), ends.copy()
    ends[-1:] = True
    # Symbols that a pair has swallowed stay in place; these lead past them to the next and the previous one.
    following = np.arange(1, len(symbols) + 1, dtype=np.int32)
    previous = np.maximum(np.arange(-1, len(symbols), dtype=np.int32), 0)
    kept, counted = np.ones(len(symbols), bool), np.zeros(len(symbols), bool)
    begin = np.flatnonzero(~ends)
    for _ in count_up() if max_rounds is None else range(max_rounds):
        if not len(begin):
            break
        order, ranked, bits = sort_pairs(symbols[begin], symbols[following[begin]], size)
        starts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
        counts = np.diff(np.append(starts, len(ranked)))
        often = counts >= min_count
        if not often.any():
            break
        pairs, counts_often = ranked[starts[often]], counts[often]
        # From here on only the places of frequent pairs matter, from left to right.
        rule = np.full(len(begin), -1, np.int32)
        rule[order[np.repeat(often, counts)]] = np.repeat(np.arange(len(pairs), dtype=np.int32), counts_often)
        frequent = np.flatnonzero(rule >= 0)
        row, rule = begin[frequent], rule[frequent]
        count = counts_often[rule]
        # A pair wins against its neighbours if it is more frequent; equal ones are taken alternately from the left.
        apart = following[row[:-1]] != row[1:]
        wins = np.ones(len(row), bool)
        wins[1:] &= apart | (count[1:] >= count[:-1])
        wins[:-1] &= apart | (count[:-1] >= count[1:])
        won = np.flatnonzero(wins)
        winner, rule = row[won], rule[won]
        number = np.arange(len(winner), dtype=np.int32)
        begins = np.append(True, following[winner[:-1]] != winner[1:])
        taken = np.flatnonzero((number - np.maximum.accumulate(np.where(begins, number, 0))) % 2 == 0)
        chosen, rule = winner[taken], rule[taken]
        is_used = np.zeros(len(pairs), bool)
        is_used[rule] = True
        heads = pairs[is_used]
        rules.append(np.stack([heads >> bits, heads & ((1 << bits) - 1)], axis=1))
        symbols[chosen] = (size + np.cumsum(is_used) - 1)[rule]
        size += len(heads)
        swallowed = following[chosen]
        kept[swallowed], ends[chosen] = False, ends[swallowed]
        following[chosen] = following[swallowed]
        previous[following[chosen]] = chosen
        counted[row] = counted[previous[chosen]] = True
        begin = np.flatnonzero(counted)
        counted[begin] = False
        begin = begin[np.flatnonzero(kept[begin] & ~ends[begin])]
    place = np.flatnonzero(kept)
    return symbols[place], place, np.concatenate(rules)


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """Number of tokens each rule expands to."""
    lengths = np.zeros(len(rules), np.int64)
    for r, (left, right) in enumerate(rules.tolist()):
        lengths[r] = ((lengths[left - first_rule] if left >= first_rule else 1)
                      + (lengths[right - first_rule] if right >= first_rule else 1))
    return lengths


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int) -> np.ndarray:
    """The tokens that ``symbols`` stand for; any slice of a store's symbols can be expanded by itself.

    ``lengths`` tell where the tokens of every symbol begin, so each rule is followed only where it occurs.
    """
    spans = np.ones(len(symbols), np.int64)
    compound = symbols >= first_rule
    spans[compound] = lengths[symbols[compound] - first_rule]
    at = np.cumsum(spans) - spans
    tokens = np.empty(int(spans.sum()), np.uint32)
    left, right = rules.T
    left_spans = np.ones(len(rules), np.int64)
    left_spans[left >= first_rule] = lengths[left[left >= first_rule] - first_rule]
    while len(symbols):
        compound = symbols >= first_rule
        tokens[at[~compound]] = symbols[~compound]
        at, rule = at[compound], symbols[compound] - first_rule
        symbols, at = np.concatenate([left[rule], right[rule]]), np.concatenate([at, at + left_spans[rule]])
    return tokens


def pack_shard(shard: int, doc_ids: list, tokens: list[np.ndarray], first_rule: int, min_count: int,
               max_rounds: int | None) -> dict:
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    stream, borders = np.concatenate(tokens), np.cumsum(lengths)
    ends = np.zeros(len(stream), bool)
    ends[borders - 1] = True
    symbols, place, rules = compress(stream, ends, first_rule, min_count, max_rounds)
    per_doc = np.diff(np.searchsorted(place, borders), prepend=0)
    raw = lambda values: np.asarray(values).astype("<u4").tobytes()
    return {"shard": shard, "doc_ids": doc_ids, "doc_symbols": raw(per_doc), "doc_tokens": raw(lengths),
            "rules": raw(rules), "lengths": raw(rule_lengths(rules, first_rule)), "symbols": raw(symbols),
            "first_rule": first_rule, "tokens": len(stream)}


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text", shard_tokens: int = 1 << 20, min_count: int = 16,
                 max_rounds: int | None = None) -> None:
    """Tokenise the whole texts of ``docs`` and write them to a token store at ``path`` in ascending id order.

    Null texts hold the end id only.  Null ids come first; rows that repeat an
    id follow each other in the order of their texts.  Ids must be integers.
    """
    if not isinstance(docs.schema[id_col].dataType, LongType):
        docs = docs.withColumn(id_col, F.col(id_col).cast("long"))

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, end = ChunkTokenizer(tokenizer_path), np.array([end_id], np.uint32)
        first_rule = max(tokenizer.size, end_id + 1)
        shard, ids, tokens, held = TaskContext.get().partitionId() << 32, [], [], 0
        for frame in frames:
            for doc_id, found in zip(frame["id"], tokenizer.encode(frame["text"].tolist())):
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                tokens.append(np.append(found, end))
                held += len(found) + 1
                if held >= shard_tokens:
                    yield pd.DataFrame([pack_shard(shard, ids, tokens, first_rule, min_count, max_rounds)])
                    shard, ids, tokens, held = shard + 1, [], [], 0
        if ids:
            yield pd.DataFrame([pack_shard(shard, ids, tokens, first_rule, min_count, max_rounds)])

    (in_small_batches(docs).select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInPandas(pack, STORE).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, tokens)`` of every document in a token store.

    ``tokens`` are little-endian unsigned 32-bit integers, the end id last;
    ``start`` counts the tokens of all documents before.
    """

    def unpack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                values = lambda raw: np.frombuffer(raw, "<u4").astype(np.int64)
                rules = values(row.rules).reshape(-1, 2)
                stream = expand(values(row.symbols), rules, values(row.lengths), row.first_rule)
                stream, lengths = stream.astype("<u4").tobytes(), values(row.doc_tokens)
                starts = np.cumsum(lengths) - lengths
                yield pd.DataFrame({
                    "doc_id": pd.array(row.doc_ids, "Int64"), "start": row.start + starts, "n_tokens": lengths,
                    "tokens": [stream[4 * a: 4 * (a + n)] for a, n in zip(starts.tolist(), lengths.tolist())]})

    store = spark.read.parquet(path)
    # A shard's number begins with that of its task, so the tasks' sums are added up first.
    shards = store.select("shard", F.shiftright("shard", 32).alias("task"), "tokens")
    earlier = lambda window: F.coalesce(
        F.sum("tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tasks = shards.groupBy("task").agg(F.sum("tokens").alias("tokens"))
    tasks = tasks.select("task", earlier(Window.orderBy("task")).alias("before"))
    within = earlier(Window.partitionBy("task").orderBy("shard"))
    starts = shards.select("shard", "task", within.alias("within")).join(tasks, "task").select(
        "shard", (F.col("before") + F.col("within")).alias("start"))
    starts = runtime.cut_lineage(starts, spark, "tokens/starts")
    return store.drop("doc_symbols").join(starts, "shard").mapInPandas(
        unpack, "doc_id long, start long, n_tokens long, tokens binary")
