"""Language scores against a sum over all cuts of a word, and accuracy on held-out texts."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest

from devicelake.llm import language_id

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def cuts(word: str, pieces: dict[str, int]):
    """All ways to write a word as pieces; a letter without a piece stands for itself."""
    if not word:
        yield []
    for n in range(1, len(word) + 1):
        if word[:n] in pieces or n == 1:
            for rest in cuts(word[n:], pieces):
                yield [pieces.get(word[:n], len(pieces)), *rest]


def test_sums_over_all_cuts():
    vocabulary = language_id.pieces(VOCABULARY)
    pieces = {t: i for i, t in enumerate(vocabulary.texts)}
    rng = np.random.default_rng(1)
    p = rng.random((len(pieces) + 1, 2)) / 1000
    words = ["the", "a", "straße", "nation", "ꙮx", "information", "été", "xxxxxxxx", "z"]
    counts = np.arange(1.0, len(words) + 1)
    expected, found = np.zeros(len(pieces) + 1), []
    for word, n in zip(words, counts):
        each = [(c, math.prod(p[i, 0] for i in c)) for c in cuts("▁" + word, pieces)]
        found.append(math.log(sum(x for _, x in each)))
        for c, x in each:
            for i in c:
                expected[i] += n * x / math.exp(found[-1])
    assert np.allclose(language_id.word_logs(vocabulary, words, p)[:, 0], found)
    assert np.allclose(language_id.Lattice(vocabulary, words).expected(p[:, :1], counts), expected)


def made_up(rng: random.Random, syllables: list[str], n: int) -> str:
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))


def test_held_out_and_odd_texts(spark):
    rng = random.Random(5)
    speech = {"aa": ["ka", "to", "mi", "re", "su"], "bb": ["ka", "rdh", "sch", "mi", "ung"], "cc": ["жи", "ка", "то", "ши"]}
    train = [(made_up(rng, s, 60), lang) for lang, s in speech.items() for _ in range(20)] + [(None, "aa"), ("ka", None), ("", "bb"), ("12", "zz")]
    labelled = spark.createDataFrame(train, "text string, lang string").repartition(3)
    test = [(i, made_up(rng, speech[lang], 12), lang) for i, lang in enumerate(list(speech) * 20)]
    odd = [(100, None, "und"), (101, "", "und"), (102, "12 ½ Ⅷ _ !?", "und"), (None, "жижижи", "cc"), (103, "schrdh" * 50_000, "bb")]
    docs = spark.createDataFrame(test + odd, "doc_id bigint, text string, score string")
    result = language_id.predict(docs, labelled, VOCABULARY)
    assert result.columns == ["doc_id", "text", "lang_pred", "score"]
    rows = {r.doc_id: r for r in result.collect()}
    assert {i: r.lang_pred for i, r in rows.items()} == {i: lang for i, _, lang in test + odd}
    assert all(r.score == 0 if r.lang_pred == "und" else 0 < r.score <= 1 for r in rows.values())


@pytest.mark.parametrize("at_once", [1, 2])
def test_groups_of_languages(spark, monkeypatch, at_once):
    labelled = spark.createDataFrame([("kato mire", "aa"), ("schung", "bb"), ("жика", "cc")], "text string, lang string")
    docs = spark.createDataFrame([(1, "miremi"), (2, "ungsch"), (3, "ка"), (4, "?")], "doc_id int, text string")
    want = sorted(map(tuple, language_id.predict(docs, labelled, VOCABULARY).collect()))
    monkeypatch.setattr(language_id, "LANGUAGES_AT_ONCE", at_once)
    got = sorted(map(tuple, language_id.predict(docs, labelled, VOCABULARY).collect()))
    assert [r[:3] for r in got] == [r[:3] for r in want] and np.allclose([r[3] for r in got], [r[3] for r in want])


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id int, text string")
    none = spark.createDataFrame([], "text string, lang string")
    assert language_id.predict(docs, none, VOCABULARY).first().lang_pred == "und"
    assert language_id.predict(docs.where("false"), none, VOCABULARY).count() == 0
