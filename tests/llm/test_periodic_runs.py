"""Runs of repeated words against trying every period in plain Python."""

import random

import numpy as np

from unitecon.llm.periodic_runs import RangeSuccessor, collapse_runs


def every_run(words):
    """Start, length and period of all runs, from the stretches in which words a period apart are equal."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                length = i + period - start
                if length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((s, n, p) for (s, n), p in found.items())


def made_up_texts(seed, count):
    rng = random.Random(seed)

    def some(size, kinds):
        return [f"w{rng.randrange(kinds)}" for _ in range(size)]

    for _ in range(count):
        words = []
        for _ in range(rng.randint(1, 6)):
            unit = some(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 33, 50]), rng.choice([1, 2, 3, 1000]))
            if rng.random() < 0.4:  # periods that hold runs themselves
                unit = some(rng.randint(0, 9), 2) + unit * rng.randint(2, 9) + some(rng.randint(0, 3), 2)
            words += (unit * rng.randint(1, 6) + unit[: rng.randint(0, len(unit))]) + some(rng.randint(0, 12), 3)
        yield " ".join(words)


def test_range_successor():
    rng = np.random.default_rng(1)
    values = rng.permutation(500)[:300]
    low, high = np.sort(rng.integers(0, 301, (2, 2000)), axis=0)
    bound = rng.integers(0, 700, 2000)
    expected = [min((int(v) for v in values[a:b] if v >= c), default=-1) for a, b, c in zip(low, high, bound, strict=True)]
    assert RangeSuccessor(values)(low, high, bound).tolist() == expected


def test_runs(spark):
    texts = [*made_up_texts(2, 400), "", " \n", None, "ä " * 23, "ä\t" * 24, "a b " * 3000, "one  two"]
    rows = [*enumerate(texts), (None, texts[0]), (3, texts[3])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, runs string").repartition(3)
    expected, kept = [], 0
    for key, text in rows:
        words = (text or "").split()
        runs = every_run(words)
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        expected.append((key, runs, best, " ".join(w for i, w in enumerate(words) if i not in gone)))
        kept += bool(runs)
    assert kept > 250
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.strongest and tuple(r.strongest), r.collapsed_text)
             for r in collapse_runs(docs).collect()]
    assert sorted(map(str, found)) == sorted(map(str, expected))
    assert collapse_runs(docs.limit(0)).count() == 0
