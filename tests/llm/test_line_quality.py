"""Quality counts against plain Python, and the effect of shared lines."""

from __future__ import annotations

import random
import re

from devicelake.llm import line_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    runs: dict[tuple, list[int]] = {}
    for i in range(len(words) - 7):
        runs.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {j for at in runs.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def documents():
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choices([f"w{i}é" for i in range(400)], k=n))
    texts = [None, "", " \n\t ", "a b c d e f g h", "a b c d e f g h " * 3, "x " * 500, "one\none\n one\n\n#*$ <b>|&%", "a\x0bb\x0cc\rd\xa0e 🙂🙂"]
    texts += [prose(n) for n in (7, 8, 9, 19, 20, 21, 300)]
    part = prose(30)
    texts += [f"{prose(60)} {part} {prose(5)}\n{part} {part[:40]}\n{prose(50)}"]
    return texts, prose


def test_counts(spark):
    texts, _ = documents()
    rows = [(i, t, None, 0, "k") for i, t in enumerate(texts)] + [(4, texts[4], None, 0, "k")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int, key string")
    got = line_quality.assess(df).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counts(texts[r.doc_id]), r
        assert r.kept != r.base_failed


def test_shared_lines(spark):
    _, prose = documents()
    notice = "Copyright. All rights are reserved by the owners of this made up site and by nobody else here"
    body = [prose(60) for _ in range(60)]
    rows = [(i, f"{body[i]}\n{notice.title() if i % 2 else notice}\n{prose(30)}", "a") for i in range(50)]
    rows += [(100 + i, f"{prose(2)}\n{notice}\n{notice}\n{notice.upper()}", "a") for i in range(5)]  # hardly anything else
    copy = f"{prose(40)}\n{prose(40)}\n{prose(40)}"
    rows += [(200 + i, copy, "a") for i in range(40)] + [(300, notice + "\n" + prose(30), "b"), (301, None, "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    kept = {r.doc_id for r in line_quality.assess(df).where("kept").collect()}
    assert kept == {r[0] for r in rows} - {100, 101, 102, 103, 104, 301}
    cleaned = {r.doc_id: r.text for r in line_quality.clean(df).collect()}
    assert set(cleaned) == kept
    assert cleaned[7] == rows[7][1].split("\n")[0] + "\n" + rows[7][1].split("\n")[2]
    assert cleaned[200] == copy and cleaned[300] == rows[-2][1]


def test_shared_blocks(spark):
    _, prose = documents()
    menu, footer = [f"Menu entry {i} of this site" for i in range(5)], [f"Footer line {i} of this site" for i in range(3)]
    body = [prose(80) for _ in range(40)]
    rows = [(i, "\n".join([*menu, b, *footer]), "a") for i, b in enumerate(body)]
    rows += [(100 + i, "\n".join((menu + footer)[i % 3:]), "a") for i in range(6)]  # nothing but shared lines
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    assert {r.doc_id: r.text for r in line_quality.clean(df).collect()} == dict(enumerate(body))


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string, source string, n_chars long")
    assert line_quality.assess(df).collect() == [] and line_quality.clean(df).columns == df.columns
