"""The language of a text, from unigram probabilities of vocabulary pieces.

Every language has a probability for each piece of a fixed public vocabulary.  A word can
be cut into pieces in many ways; its probability is the sum over all of them, found by a
forward pass over its letters.  A text's probability is the product over its words, and
the language under which it is greatest is the answer.

``learn`` starts from equal probabilities and improves them by expectation maximisation
over the counts of all words of the labelled texts: each round adds up how often a piece is
expected to occur in the cuts of every word.  Nothing is sampled, and the tables that
reach the driver have one row for each piece and language.

Words are runs of letters in lower case; a longer run than ``LONGEST_WORD`` counts as
several words.  A text that is null or has no letter is ``und`` with score 0.  With no
labelled text at all every text is.  Other columns are passed on, whatever their names,
except for ``lang_pred`` and ``score``, which are replaced.  Ties go to the language whose
name comes first.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devicelake.session import cut_lineage

UNKNOWN_LANGUAGE = "und"

#: Letters of a word at most, and the pattern of words.
LONGEST_WORD = 24
WORD = re.compile(rf"[^\W\d_]{{1,{LONGEST_WORD}}}")

#: Probability of a letter that the vocabulary lacks, equal in all languages.
MISSING_LETTER = 1e-8

#: Rounds of expectation maximisation, and what is added to every piece's count.
ROUNDS = 4
SMOOTHING = 0.01

#: Languages whose probabilities a task holds at once: 16 MB for 32,000 pieces.
LANGUAGES_AT_ONCE = 64

#: Texts whose words are looked at together.
SLICE_ROWS = 1000

_BASE, _SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(43)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)


class Pieces:
    """A vocabulary's pieces, found by the hash of their letters; the first letter of a word follows a ``▁``."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        self.texts = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not special(i)]
        sizes = np.array([len(t) for t in self.texts])
        codes, starts, hashes = _codes("".join(self.texts)), np.cumsum(sizes) - sizes, np.zeros(len(self.texts), np.uint64)
        for j in range(sizes.max()):
            some = np.flatnonzero(sizes > j)
            hashes[some] = hashes[some] * _BASE + codes[starts[some] + j]
        hashes *= _BASE  # spreads short pieces too
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        # Pieces whose hashes begin with the same bits stand together; most other letters have bits that no piece has.
        begins = (self.hashes >> _SHIFT).astype(np.int64)
        self.known = np.zeros(1 << 21, bool)
        self.known[begins] = True
        self.first = np.zeros(1 << 21, np.int32)
        self.first[begins[::-1]] = np.arange(len(begins))[::-1]
        self.most = int(np.bincount(begins).max())
        self.longest = min(int(sizes.max()), LONGEST_WORD + 1)

    def __len__(self) -> int:
        return len(self.texts)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and which pieces."""
        hashes = hashes * _BASE
        begins = hashes >> _SHIFT
        some = np.flatnonzero(self.known[begins])
        hashes, at = hashes[some], self.first[begins[some]]
        for _ in range(1, self.most):
            at = at + (self.hashes[at] < hashes)
            at = np.minimum(at, len(self.hashes) - 1)
        same = self.hashes[at] == hashes
        return some[same], self.order[at[same]]


_pieces: dict[str, Pieces] = {}


def pieces(path: str) -> Pieces:
    """One vocabulary for each worker process."""
    if path not in _pieces:
        _pieces[path] = Pieces(path)
    return _pieces[path]


class Lattice:
    """All cuts of some words into pieces: at every letter, the pieces that end there."""

    def __init__(self, vocabulary: Pieces, words: list[str]):
        texts = ["▁" + w for w in words]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.order = np.argsort(-sizes, kind="stable")  # the words that reach a letter come first
        codes, starts = _codes("".join(texts)), (np.cumsum(sizes) - sizes)[self.order]
        self.longest = int(sizes.max(initial=0))
        self.active = [len(texts), *(int((sizes > j).sum()) for j in range(self.longest)), 0]
        self.steps: list[list[tuple[int, np.ndarray, np.ndarray]]] = []
        prefix, power = [np.zeros(len(texts), np.uint64)], np.cumprod(np.full(vocabulary.longest, _BASE))
        for j in range(self.longest):
            n = self.active[j + 1]
            prefix.append(prefix[-1][:n] * _BASE + codes[starts[:n] + j])
            ends = []
            for size in range(1, min(vocabulary.longest, j + 1) + 1):
                hit, piece = vocabulary.find(prefix[-1] - prefix[j + 1 - size][:n] * power[size - 1])
                if size == 1:  # a letter without a piece of its own can still be passed
                    known = np.full(n, len(vocabulary))
                    known[hit] = piece
                    hit, piece = np.arange(n), known
                ends.append((j + 1 - size, hit, piece))
            self.steps.append(ends)

    def forward(self, probabilities: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Probability of the letters up to each place, and of each word, summed over all cuts.

        ``probabilities`` has a row for each piece, one for missing letters, and a column for each language.
        """
        at = [np.ones((self.active[0], probabilities.shape[1]))]
        whole = np.ones_like(at[0])
        for j, ends in enumerate(self.steps):
            now = np.zeros((self.active[j + 1], probabilities.shape[1]))
            for start, hit, piece in ends:
                now[hit] += at[start][hit] * probabilities[piece]
            at.append(now)
            last = slice(self.active[j + 2], self.active[j + 1])  # the words that end here
            whole[last] = now[last]
        return at, whole

    def expected(self, probabilities: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the cuts of words that occur ``counts`` times, under one language."""
        at, whole = self.forward(probabilities)
        after = [np.zeros_like(a) for a in at]
        found = np.zeros(len(probabilities))
        weight = counts[self.order, None] / whole
        for j in range(self.longest, 0, -1):
            last = slice(self.active[j + 1], self.active[j])
            after[j][last] = weight[last]
            for start, hit, piece in self.steps[j - 1]:
                onward = after[j][hit] * probabilities[piece]
                found += np.bincount(piece, (onward * at[start][hit])[:, 0], len(found))
                after[start][hit] += onward
        return found


def word_logs(vocabulary: Pieces, words: list[str], probabilities: np.ndarray) -> np.ndarray:
    """Log probability of each word under each language."""
    out = np.zeros((len(words), probabilities.shape[1]))
    for i in range(0, len(words), 20_000):
        lattice = Lattice(vocabulary, words[i:i + 20_000])
        out[i + lattice.order] = np.log(lattice.forward(probabilities)[1])
    return out


def word_counts(labelled: DataFrame) -> DataFrame:
    """``lang, word, n`` over all rows of ``text, lang``; each batch is summed up before the shuffle."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, Counter] = {}
            for text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                found.setdefault(lang, Counter()).update(WORD.findall(text.lower()))
            for lang, words in found.items():
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())],
                                                 names=["lang", "word", "n"])

    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    return rows.mapInArrow(counted, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def learn(words: DataFrame, languages: list[str], vocabulary_path: str, rounds: int = ROUNDS) -> np.ndarray:
    """Piece probabilities of the languages, one column each, from a table of ``word_counts``."""
    size = len(pieces(vocabulary_path))
    column = {lang: i for i, lang in enumerate(languages)}
    sc = words.sparkSession.sparkContext
    model = np.full((size + 1, len(languages)), 1 / size)
    model[size] = MISSING_LETTER
    for _ in range(rounds):
        shared = sc.broadcast(model)

        def expected(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            vocabulary, total = pieces(vocabulary_path), {}
            for batch in batches:
                for lang, some in batch.groupby("lang"):
                    one = shared.value[:, [column[lang]]]
                    found = Lattice(vocabulary, some["word"].tolist()).expected(one, some["n"].to_numpy(np.float64))
                    total[lang] = total.get(lang, 0) + found[:size]
            for lang, found in total.items():
                piece = np.flatnonzero(found)
                yield pd.DataFrame({"lang": lang, "piece": piece, "n": found[piece]})

        mine = words.where(F.col("lang").isin(languages))
        sums = mine.mapInPandas(expected, "lang string, piece int, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
        counts = np.full((size, len(languages)), SMOOTHING)
        counts[sums["piece"].to_numpy(), sums["lang"].map(column).to_numpy(int)] += sums["n"].to_numpy()
        model = np.vstack([counts / counts.sum(axis=0), model[size:]])
        shared.unpersist()
    return model


def text_logs(vocabulary: Pieces, texts: list[str | None], probabilities: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of words with a letter in each text, and its log probability under each language."""
    found = [WORD.findall((t or "").lower()) for t in texts]
    row = np.repeat(np.arange(len(texts)), np.fromiter(map(len, found), np.int64, len(found)))
    codes, words = pd.factorize(np.array([w for some in found for w in some], object))
    spoken = np.array([w.isalpha() or any(map(str.isalpha, w)) for w in words], bool)  # the pattern also takes signs like ½
    logs = word_logs(vocabulary, list(words), probabilities) * spoken[:, None]
    counts = np.bincount(row, spoken[codes], len(texts))
    return counts, np.column_stack([np.bincount(row, logs[codes, i], len(texts)) for i in range(probabilities.shape[1])])


def predict(documents: DataFrame, labelled: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the language's share of the text's probability) to documents.

    Learns from the rows of ``labelled``, which has ``text`` and ``lang``.
    """
    words = cut_lineage(word_counts(labelled))
    languages = sorted(r.lang for r in words.select("lang").distinct().collect())
    keep = [c for c in documents.columns if c.lower() not in ("text", "lang_pred", "score")]
    rows = documents.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in keep]).alias("row"), "text", F.lit(UNKNOWN_LANGUAGE).alias("best"), F.lit(float("-inf")).alias("best_log"), F.lit(float("-inf")).alias("all_log"))
    # Each pass compares one more group of languages with the best one so far.
    for i in range(0, len(languages), LANGUAGES_AT_ONCE):
        group = languages[i:i + LANGUAGES_AT_ONCE]
        rows = _compare(rows, group, learn(words, group, vocabulary_path), vocabulary_path)
    score = F.when(F.col("best") == UNKNOWN_LANGUAGE, 0.0).otherwise(F.least(F.exp(F.col("best_log") - F.col("all_log")), F.lit(1.0)))
    columns = [F.col("text") if c.lower() == "text" else F.col(f"row.`{c}`").alias(c) for c in documents.columns if c in keep or c.lower() == "text"]
    return rows.select(*columns, F.col("best").alias("lang_pred"), score.alias("score"))


def _compare(rows: DataFrame, languages: list[str], model: np.ndarray, vocabulary_path: str) -> DataFrame:
    """Update each row's best language, its log probability and that of all languages together."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(languages, object)
        for whole in batches:
            for i in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(i, SLICE_ROWS)
                n_words, logs = text_logs(pieces(vocabulary_path), batch["text"].to_pylist(), shared.value)
                top = logs.argmax(axis=1)
                top_log = logs[np.arange(len(logs)), top]
                best, best_log, all_log = (batch[c].to_numpy(zero_copy_only=False) for c in ("best", "best_log", "all_log"))
                here = np.logaddexp.reduce(logs, axis=1)
                better, some = (top_log > best_log) & (n_words > 0), n_words > 0
                new = {"best": np.where(better, names[top], best), "best_log": np.where(better, top_log, best_log),
                       "all_log": np.where(some, np.logaddexp(all_log, here), all_log)}
                yield pa.RecordBatch.from_arrays([batch["row"], batch["text"], *(pa.array(v) for v in new.values())], names=["row", "text", *new])

    return rows.mapInArrow(compared, rows.schema)
