"""Removal of repeated passages and bytes against counting every window in memory."""

import random
from collections import Counter

import pytest

from unitecon.llm import suffix_dedup
from unitecon.llm.substring_dedup import remove_repeated_passages


def made_up_rows(seed, pieces, joiner):
    """Texts built from random and common pieces, with runs, repeated rows, nulls and empty texts."""
    rng = random.Random(seed)

    def text(size):
        return joiner.join(rng.choice(pieces) for _ in range(size))

    common = [text(rng.randint(40, 200)) for _ in range(6)]
    rows = []
    for i in range(100):
        parts = [rng.choice([text(rng.randint(0, 60)), rng.choice(common), joiner.join(["a"] * rng.randint(1, 300)),
                             rng.choice(common)[rng.randint(0, 80):]]) for _ in range(rng.randint(0, 4))]
        rows.append((i, joiner.join(parts), i))
    return [*rows, (None, rows[3][1], 0), rows[5], (7, None, 1), (None, None, None), (8, "", 2), (9, " ", 3),
            (10, joiner.join(["ab"] * 20_000), 4)]


def flags(units, window, counts):
    gone = [False] * len(units)
    for i in range(len(units) - window + 1):
        if counts[tuple(units[i: i + window])] > 1:
            gone[i: i + window] = [True] * window
    return gone


def test_passages(spark):
    rows = made_up_rows(1, ["w1", "w2", "w3", "w4", "w5"], " ")
    split = [(r[1] or "").split() for r in rows]
    counts = Counter(tuple(u[i: i + 35]) for u in split for i in range(len(u) - 34))
    expected = []
    for (key, *_), units in zip(rows, split, strict=True):
        gone = flags(units, 35, counts)
        expected.append((key, " ".join(u for u, g in zip(units, gone, strict=True) if not g), len(units), sum(gone)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int").repartition(4)
    found = [tuple(r) for r in remove_repeated_passages(docs).collect()]
    assert sorted(map(str, found)) == sorted(map(str, expected))


@pytest.mark.parametrize("most_kinds", [suffix_dedup.MOST_KINDS, 1])
def test_bytes(spark, monkeypatch, most_kinds):
    monkeypatch.setattr(suffix_dedup, "MOST_KINDS", most_kinds)
    rows = made_up_rows(2, ["ab", "c ", "dé", "e f", "x"], "")
    raw = [(r[1] or "").encode() for r in rows]
    counts = Counter(tuple(u[i: i + 200]) for u in raw for i in range(len(u) - 199))
    expected = []
    for (key, *_), units in zip(rows, raw, strict=True):
        gone = flags(units, 200, counts)
        runs = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        expected.append((key, bytes(u for u, g in zip(units, gone, strict=True) if not g), len(units), sum(gone), runs))
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int").repartition(4)
    found = [(r[0], bytes(r[1]), *r[2:]) for r in suffix_dedup.remove_repeated_bytes(docs).collect()]
    assert sorted(map(str, found)) == sorted(map(str, expected))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).count() == 0
    assert suffix_dedup.remove_repeated_bytes(docs).count() == 0
