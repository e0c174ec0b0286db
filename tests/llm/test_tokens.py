"""Piece ids and token stores against the tokenizer libraries and exact round trips."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from civicdata.llm import token_files
from civicdata.llm.chunk_ids import library_ids
from civicdata.llm.pieces import PieceModel, decode_pieces, encode_pieces
from civicdata.llm.token_files import ChunkTokenizer, compress, expand, read_tokens, rule_lengths, write_tokens

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", " ", "   a   b ", "a\n\n\tb  \n  c", "▁▁a▁", "aaaaaaaaaaaaa", " " * 1000 + "x" + " " * 37, "<s>hi</s> <unk>",
       "\x00\x01", "😀🇧🇷", "数据处理 引擎 ཀ", "ab" * 500, "don't  stop!!  it's", "\r\n x", "<|endoftext|> a", "b  <|endoftext|>\n c<|endoftext|>", "x   y  z"]


@pytest.fixture(scope="module")
def pieces():
    return PieceModel(PIECES), sentencepiece.SentencePieceProcessor(model_file=PIECES)


@pytest.fixture(scope="module")
def chunks():
    return ChunkTokenizer(BYTES), tokenizers.Tokenizer.from_file(BYTES)


def scramble(seed):
    rng = random.Random(seed)
    return ["".join(rng.choice("ab  \n\té▁the数ཀ'1") for _ in range(rng.randint(1, 70))) for _ in range(800)]


def test_encoding_and_decoding_equal_the_library(pieces):
    own, library = pieces
    texts = ODD + scramble(1)
    ids = own.encode(texts)
    assert [x.tolist() for x in ids] == library.encode(texts)
    assert [own.decode(x) for x in ids] == library.decode([x.tolist() for x in ids])


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([0, 1, 2, 3, 147, 163, 200, 230, 259, 264, 28705, 500]), max_size=9))
def test_any_ids_decode_like_the_library(pieces, ids):
    assert pieces[0].decode(np.array(ids, np.int32)) == pieces[1].decode(ids)


def test_piece_columns(spark):
    docs = spark.createDataFrame([(1, None, 5), (None, "hello  world", 6)], "doc_id long, text string, piece_ids int")
    rows = decode_pieces(encode_pieces(docs, PIECES), PIECES).collect()
    assert [(r["piece_ids"] != [], r["decoded"]) for r in rows] == [(False, ""), (True, "hello  world")]


def test_chunks_equal_whole_texts(chunks):
    rng = random.Random(4)
    # Made-up words between marks, so that lines begin with words and words end in any marks.
    marked = ["".join(rng.choice(["Word", "été", "s", "ll", " ", " ", "\n", "'", "$$$", ".</b>", "x_y"])
                      for _ in range(rng.randint(1, 40))) for _ in range(3000)]
    texts = ODD + scramble(2) + marked + ["One\nTwo, three's end' and'\nso (it) is%%%\nÉnd.", "\nÉté\n\nDe ss"]
    assert [x.tolist() for x in chunks[0].encode(texts)] == [
        e.ids for e in chunks[1].encode_batch(texts, add_special_tokens=False)]


def test_plain_words_go_straight_to_the_model(monkeypatch):
    split = []
    monkeypatch.setattr(token_files, "library_ids", lambda library, texts: split.extend(texts) or library_ids(library, texts))
    text = "Several plain words,\nsome été twice: some 12 x_y"
    ids = ChunkTokenizer(BYTES).encode([text])[0].tolist()
    assert ids == tokenizers.Tokenizer.from_file(BYTES).encode(text, add_special_tokens=False).ids
    assert sorted(split) == ["", "", "\n", " 12", " x_y", ",", ":"]


def test_tokenizer_that_changes_texts(scratch_dir):
    library = tokenizers.Tokenizer.from_file(BYTES)
    library.normalizer = tokenizers.normalizers.Lowercase()
    library.save(f"{scratch_dir}/lower.json")
    texts = ["Some WORDS, Été\nand Some\nÉTÉ.", *scramble(3)]
    assert [x.tolist() for x in ChunkTokenizer(f"{scratch_dir}/lower.json").encode(texts)] == [
        e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=200), st.integers(2, 4))
def test_grammar_round_trip(values, min_count):
    stream = np.array(values, np.int64)
    ends = stream == 0
    symbols, place, rules = compress(stream, ends, 10, min_count, 8)
    lengths = rule_lengths(rules, 10)
    assert expand(symbols, rules, lengths, 10).tolist() == values
    assert sum(int(lengths[s - 10]) if s >= 10 else 1 for s in symbols.tolist()) == len(values)
    # Documents begin at a symbol, so each can be expanded by itself.
    for border in np.flatnonzero(ends)[:-1] + 1:
        assert border == len(values) or border in place


def test_grammar_leaves_no_frequent_pair():
    rng = np.random.default_rng(1)
    stream = np.concatenate([np.append(part, 0) for part in [rng.integers(1, 5000, 4000)] * 20
                             + [rng.integers(1, 40, 900) for _ in range(30)]])
    symbols, place, rules = compress(stream, stream == 0, 5000, 16)
    assert np.array_equal(expand(symbols, rules, rule_lengths(rules, 5000), 5000), stream)
    last = np.append(place[1:], len(stream)) - 1
    pairs = np.stack([symbols[:-1], symbols[1:]])[:, stream[last[:-1]] != 0]
    assert np.unique(pairs, axis=1, return_counts=True)[1].max() < 16


def test_token_store_round_trip(spark, scratch_dir, chunks):
    texts = {i: t for i, t in enumerate(ODD * 3 + ["the same words again " * 400] * 5)} | {999: None}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, tokens string")
    path = f"{scratch_dir}/store"
    write_tokens(docs.repartition(3), path, BYTES, end_id=2, shard_tokens=3000)
    rows = sorted(read_tokens(spark, path).collect(), key=lambda r: r["doc_id"])
    start = 0
    for row, (i, text) in zip(rows, sorted(texts.items()), strict=True):
        ids = np.array(chunks[1].encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (i, start, len(ids))
        assert zlib.crc32(bytes(row["tokens"])) == zlib.crc32(ids.tobytes())
        start += len(ids)
    store = spark.read.parquet(path)
    assert store.count() > 1 and store.selectExpr("sum(length(symbols)) / 4 < sum(tokens) / 2").first()[0]
    write_tokens(docs.limit(0), f"{scratch_dir}/none", BYTES, end_id=2)
    assert read_tokens(spark, f"{scratch_dir}/none").count() == 0
