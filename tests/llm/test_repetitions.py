"""Periodic runs against a word-by-word search.  All texts are made up for the tests."""

import random
import re

import pytest

from salesmart.llm import repetitions


def plain(text, repeats=4, least=6):
    """(runs, collapsed text), by following every period through the text."""
    x = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    found = {}
    for q in range(1, len(x) // repeats + 1):
        i = 0
        while i + q < len(x):
            j = i
            while j + q < len(x) and x[j] == x[j + q]:
                j += 1
            if j > i and j + q - i >= max(least, repeats * q):
                found.setdefault((i, j + q), q)
            i = max(j, i + 1)
    runs = sorted((a, b - a, q) for (a, b), q in found.items())
    runs.sort(key=lambda r: (r[0], r[2]))
    gone = {k for a, n, q in runs for k in range(a + q, a + n)}
    return runs, " ".join(w for k, w in enumerate(x) if k not in gone)


def texts(seed=8):
    rnd = random.Random(seed)
    out = [None, "", " \n\t", "one", "ab " * 5, "ab " * 6, "a\tb\n" * 4, "x " + "é ü " * 9 + "x", "a b " * 40 + "c d e " * 30, "w " * 900]
    for _ in range(150):
        words = [rnd.choice("abcde"[: rnd.randint(1, 5)]) for _ in range(rnd.randint(1, 120))]
        a, p = rnd.randrange(len(words)), rnd.randint(1, 20)
        if rnd.random() < 0.7:
            words[a:] = [words[a + (k - a) % p] if a + (k - a) % p < len(words) else "z" for k in range(a, len(words))]
        out.append(rnd.choice([" ", "\n", "  "]).join(words))
    return out + out[:12]  # repeated rows


def test_runs_match_a_plain_search(spark):
    rows = [(k, t, "clash", k) for k, t in enumerate(texts())] + [(None, "a " * 9, None, None)]
    found = repetitions.find_runs(spark.createDataFrame(rows, "doc_id bigint, text string, runs string, start int").repartition(3))
    assert found.columns == ["doc_id", "text", "start", "runs", "collapsed"]
    got = found.collect()
    assert len(got) == len(rows)
    for r in got:
        assert ([tuple(x) for x in r.runs], r.collapsed) == plain(r.text), r.text


@pytest.mark.parametrize(("repeats", "least"), [(2, 1), (3, 10)])
def test_other_thresholds(spark, repeats, least):
    rows = [(t,) for t in texts(9) if not t or len(t) < 1000]
    for r in repetitions.find_runs(spark.createDataFrame(rows, "body string"), "body", repeats, least).collect():
        assert ([tuple(x) for x in r.runs], r.collapsed) == plain(r.body, repeats, least), r.body


def test_report_names_the_longest_run(spark):
    rows = [(1, "a b " * 5 + "c " * 10), (2, "no run here"), (3, None)]
    got = {r.doc_id: r for r in repetitions.run_report(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert tuple(got[1])[:6] == (1, 2, 0, 10, 2, 5000)
    assert tuple(got[2])[:6] == (2, 0, None, None, None, None) and got[3].n_runs == 0


def test_long_copies_in_one_slice(spark):
    rnd = random.Random(3)
    long = " ".join(rnd.choices([f"w{k}" for k in range(300)], k=2500))
    rows = [(k, long + " tail" * 7) for k in range(4)]
    found = repetitions.find_runs(spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)).collect()
    assert all([tuple(x) for x in r.runs] == plain(r.text)[0] and r.runs[-1].period == 1 for r in found)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert repetitions.find_runs(empty).count() == 0 == repetitions.run_report(empty).count()
