"""Round trips of the token store and equality with the tokenizer itself."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from devicelake.llm import token_store

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")

# Made-up texts with marks, special-token strings, odd white space, combining marks and other scripts.
TEXTS = [
    "Hello, World. It's a test... isn't it?", "", None, "   \n\t ", "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>.", "x.y. U.S.A., 3.14,",
    "É é İstanbul ΑΣ ΟΔΟΣ, ǅ", "word " * 3000, "z" * 5000, "tab\tseparated\x0bvertical\x0cfeed em\xa0nbsp", "日本語 テキスト。 한국어", "…,. ,,, ..", "a. b, c.,",
    "İ, İ. Iİ, i̇, ŉ. ǰ, ΐ. ß, İSTANBUL.",
]


@pytest.mark.parametrize("n", [0, 1, 5, token_store.LANES, token_store.LANES * 3 + 7, 700_001])
def test_block_round_trip(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 49_408).astype(np.uint32)
    symbols, frequencies = token_store.frequency_table(ids)
    block = token_store.encode_block(ids, symbols, frequencies)
    reader = token_store.BlockReader(symbols.astype("<u4").tobytes(), frequencies.astype("<u4").tobytes())
    assert (reader.read(block) == ids).all()
    if n > 10:
        a, b = n * 4 // 5, n * 4 // 5 + 9
        assert (reader.read(block, a, b) == ids[a:b]).all()


def test_damaged_block_is_noticed():
    ids = np.arange(5000, dtype=np.uint32) % 90
    symbols, frequencies = token_store.frequency_table(ids)
    block = token_store.encode_block(ids, symbols, frequencies) | {"crc32": 1}
    with pytest.raises(ValueError, match="checksum"):
        token_store.BlockReader(symbols.astype("<u4").tobytes(), frequencies.astype("<u4").tobytes()).read(block)


def test_words_encode_as_whole_texts():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids, counts = token_store.WordEncoder(TOKENIZER).encode(pa.array(TEXTS, pa.string()))
    for text, got in zip(TEXTS, np.split(ids, np.cumsum(counts)[:-1])):
        assert got.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_forms_of_a_word_are_learnt_once():
    encoder = token_store.WordEncoder(TOKENIZER)
    text = "word Word WORD word. Word, WORD."
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids
    assert set(encoder.known) == {"", "word", ".", ","}


def test_marks_after_a_word_are_learnt_apart():
    encoder = token_store.WordEncoder(TOKENIZER)
    text = "größe Größe! GRÖSSE größe!! word... Word!! größe..."
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids
    assert set(encoder.known) == {"", "größe", "grösse", "word", "!", "!!", "..."}


def test_full_memory_keeps_the_words_learnt_first(monkeypatch):
    monkeypatch.setattr(token_store, "REMEMBERED_WORDS", 40)
    encoder, tokenizer = token_store.WordEncoder(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    letters = "abcdefghijklmnopqrst"
    for text in ["the cat and dog", *(" ".join(f"the {a}{b}" for b in letters[:9]) for a in letters)]:
        assert encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert {"", "the", "cat", "and", "dog"} <= set(encoder.known)
        assert len(encoder.known) <= 40


def test_large_and_small_ids_take_the_same_way_back():
    for top in (70, (1 << 32) - 1):
        ids = np.array([3, top, 5, 3, 0, top], np.uint32)
        symbols, frequencies = token_store.frequency_table(ids)
        block = token_store.encode_block(ids, symbols, frequencies)
        assert token_store.BlockReader(symbols.astype("<u4").tobytes(), frequencies.astype("<u4").tobytes()).read(block).tolist() == ids.tolist()


def test_store_round_trip(spark, scratch):
    rows = [(7 * i % 101, TEXTS[i % len(TEXTS)], "extra", 1) for i in range(60)] + [(None, "no id", None, 2)]
    rows += [((1 << 60) + i, "large id", None, 3) for i in (1, 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, start string, part int")
    token_store.write_tokens(df.repartition(5), f"{scratch}/store", TOKENIZER, end_id=1)
    got = [tuple(r) for r in token_store.read_tokens(spark, f"{scratch}/store").collect()]
    tokenizer, start, want = Tokenizer.from_file(TOKENIZER), 0, []
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(got, key=str) == sorted(want, key=str)


def test_empty_table(spark, scratch):
    df = spark.createDataFrame([], "doc_id long, text string")
    token_store.write_tokens(df, f"{scratch}/store", TOKENIZER, end_id=1)
    assert token_store.read_tokens(spark, f"{scratch}/store").collect() == []
