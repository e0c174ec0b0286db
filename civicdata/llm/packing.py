"""Documents packed into training sequences of a fixed capacity by best fit over a histogram of lengths.

Documents are tokenised, ended with an end id and, where they are longer than
a sequence, cut into pieces.  Only the *number* of pieces of each length is
gathered: at most one count per possible length, however large the corpus is.
Best fit, longest first, runs over these counts and yields a plan of slots:
"pieces ``first``, ``first + 1``, ... of length ``n`` lie ``per_sequence`` at a
time in sequences ``s``, ``s + 1``, ... from ``offset`` on".  Pieces then take
their slots by length and by their rank among the pieces of that length.

The rank needs no sort.  A task numbers its pieces within each length while it
cuts them, and the pieces of earlier tasks are added from their counts, so a
length that a large share of all documents has is no burden on any one task.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf
from tokenizers import normalizers, pre_tokenizers

from civicdata import runtime
from civicdata.llm.chunk_ids import ChunkIds, library_ids, run_sums, split_marks
from civicdata.llm.words import in_small_batches

runtime.ship_by_value(__name__)

# A word of plain letters with punctuation behind it: the tokenizer always splits the two.
LETTERS_AND_MARKS = r'^(?P<word>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[.,;:!?)\]"]*)$'
WORDS_A_LINE = 64
WORD_END = "</w>"
# Bytes of text that a task encodes together.
BYTES_AT_ONCE = 4 << 20


class WordTokenizer:
    """A lower-casing tokenizer that drops white space and marks the ends of words.

    White space separates tokens and leaves no trace, so texts are cut at spaces
    and line ends.  Plain words skip the library's normalisation, which cannot
    change them beyond lower case; everything else goes through the library as it is.
    """

    def __init__(self, path: str):
        # Spark runs a task on every core, so the library's own threads would only compete for them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library, self.plain = tokenizers.Tokenizer.from_file(path), tokenizers.Tokenizer.from_file(path)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.ends_word = np.zeros(self.library.get_vocab_size(with_added_tokens=True), bool)
        self.ends_word[[i for token, i in self.library.get_vocab(with_added_tokens=False).items()
                        if token.endswith(WORD_END)]] = True
        self.chunks = ChunkIds(self.encode_chunks)

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = words.to_pylist()
        lines = [" ".join(words[i: i + WORDS_A_LINE]) for i in range(0, len(words), WORDS_A_LINE)]
        ids, _ = library_ids(self.plain, lines)
        counts = np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)
        if len(counts) != len(words):
            raise ValueError("the tokenizer does not mark the end of every word")
        return ids, counts

    def encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return split_marks(chunks, LETTERS_AND_MARKS, pc.utf8_lower, self.encode_words,
                           lambda others: library_ids(self.library, others.to_pylist()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, joined, and how many each has."""
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        ids, counts = self.chunks(split.flatten())
        return ids, run_sums(counts, split.offsets.to_numpy())


def number_alike(values: np.ndarray) -> np.ndarray:
    """How often each value occurred before in the array."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    place = np.empty(len(values), np.int64)
    place[order] = np.arange(len(values)) - np.searchsorted(ranked, ranked)
    return place


def in_large_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join batches up to about ``BYTES_AT_ONCE``, so that words are looked up together."""
    group, held = [], 0
    for batch in batches:
        group.append(batch)
        held += batch.nbytes
        if held >= BYTES_AT_ONCE:
            yield pa.concat_batches(group)
            group, held = [], 0
    if group:
        yield pa.concat_batches(group)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``(<id_col>, piece, start, length, ids, task, place)``: every document's tokens, cut at multiples of ``capacity``.

    ``ids`` are little-endian unsigned 32-bit integers.  ``place`` numbers the
    pieces of one length within their ``task``.
    """
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("task", T.IntegerType()),
        T.StructField("place", T.LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task = WordTokenizer(tokenizer_path), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in in_large_groups(batches):
            ids, counts = tokenizer.encode(batch.column(1))
            ids, counts = np.insert(ids, np.cumsum(counts), end_id).astype("<u4"), counts + 1
            pieces = -(-counts // capacity)
            doc = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(counts[doc] - piece * capacity, capacity)
            place = seen[length] + number_alike(length)
            seen += np.bincount(length, minlength=capacity + 1)
            borders = np.append(0, 4 * np.cumsum(length)).astype(np.int32)
            raw = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(borders), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(piece * capacity),
                 pa.array(length), raw, pa.array(np.full(len(doc), task, np.int32)), pa.array(place)],
                names=schema.names)

    return in_small_batches(docs).select(id_col, F.coalesce(text_col, F.lit("")).alias("text")).mapInArrow(cut, schema)


def plan_slots(counts: Mapping[int, int], capacity: int) -> pd.DataFrame:
    """Best fit, longest first, of ``counts[n]`` pieces of each length ``n``: one row per run of slots.

    Sequences with the same room are alike, so they are filled by the run, not
    one by one.  ``first`` is the rank of the run's first piece in its length.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # room left: runs of sequences (first, number)
    rooms: list[int] = []
    slots, sequences = [], 0

    def put_back(left: int, first: int, number: int) -> None:
        if left and number:
            if left not in room:
                room[left] = []
                insort(rooms, left)
            room[left].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, todo = 0, counts[length]
        while todo:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                left = rooms[at]
                first, number = room[left].pop()
                if not room[left]:
                    del room[left], rooms[at]
            else:
                left, first, number = capacity, sequences, max(1, todo // (capacity // length))
                sequences += number
            fit = left // length
            # Whole sequences first; what remains shares one more.
            for each, used in ((fit, min(number, todo // fit)), (todo % fit, 1)):
                if not each or not used or not number or not todo:
                    continue
                slots.append((length, rank, first, each, capacity - left))
                put_back(left - each * length, first, used)
                rank, todo, first, number = rank + each * used, todo - each * used, first + used, number - used
            put_back(left, first, number)
    return pd.DataFrame(slots, columns=["length", "first", "sequence", "per_sequence", "offset"], dtype=np.int64)


def place_pieces(spark: SparkSession, pieces: DataFrame, capacity: int) -> DataFrame:
    """Stored ``pieces`` with their ``sequence_id`` and ``offset`` instead of ``task`` and ``place``."""
    groups = runtime.cut_lineage(pieces.groupBy("length", "task").count(), spark, "packing/counts")
    histogram = {row["length"]: row["n"] for row in groups.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = plan_slots(histogram, capacity).sort_values(["length", "first"])
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = runtime.cut_lineage(
        groups.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")),
        spark, "packing/before")
    length, first, sequence, per_sequence, offset = (plan[c].to_numpy() for c in plan.columns)

    @pandas_udf("sequence_id long, offset long")
    def slot(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        n, rank = lengths.to_numpy(), ranks.to_numpy()
        # Lengths are small, so length and rank make one ascending key.
        at = np.searchsorted(length << 48 | first, n << 48 | rank, side="right") - 1
        beyond = rank - first[at]
        return pd.DataFrame({"sequence_id": sequence[at] + beyond // per_sequence[at],
                             "offset": offset[at] + beyond % per_sequence[at] * n})

    taken = slot("length", F.col("before") + F.col("place"))
    return pieces.join(before, ["length", "task"]).withColumn("slot", taken).select(
        *(c for c in pieces.columns if c not in ("task", "place")), "slot.sequence_id", "slot.offset")


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, piece, start, length, ids, sequence_id, offset)`` for every piece of every document.

    Only documents longer than ``capacity`` tokens are cut.  A sequence is filled
    without gaps from offset 0 on.  Null texts are empty and hold the end id
    only; rows with a null or repeated id are documents like any other; other
    columns are ignored.  An empty table gives an empty result.
    """
    pieces = runtime.cut_lineage(tokenized_pieces(docs, tokenizer_path, end_id, capacity, id_col, text_col),
                                 spark, "packing/pieces")
    return place_pieces(spark, pieces, capacity)


def join_sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, length, ids)``: the token ids of every packed sequence, ready for training."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(0).cast("long"), lambda n, part: n + part["length"]).alias("length"),
        F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))
