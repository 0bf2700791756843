"""Exact and near duplicates and similar vectors against comparing all pairs in memory."""

import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from unitecon.llm import ngram_join
from unitecon.llm.embedding_join import similar_vectors
from unitecon.llm.exact_dedup import exact_duplicates
from unitecon.llm.graph import components as linked_components
from unitecon.llm.ngram_join import near_duplicates
from unitecon.session import shared_dir


def components(size, linked):
    group = list(range(size))
    for a in range(size):
        for b in range(a):
            if group[a] != group[b] and linked(a, b):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    return group


def test_exact_duplicates(spark):
    rows = [(1, "Same Text", "x"), (2, "same text", "y"), (3, "same texT ", "z"), (4, None, None), (5, "", "z"),
            (6, "ÄB", "z"), (7, "äb", "z"), (8, "other", "z"), (8, "other", "z"), (None, "OTHER", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    found = exact_duplicates(docs, hash_all=True).collect()
    kept = sorted((r.doc_id, r.group_size) for r in found if r.kept)
    assert kept == [(2, 2), (3, 1), (5, 2), (6, 1), (7, 1), (8, 3)]
    assert {r.doc_id: r.keep_id for r in found}[1] == 2 and len(found) == len(rows)
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(25):  # families of edited copies, of which some links hold only through the original
        words = [f"w{rng.randint(0, 5000)}" for _ in range(rng.randint(5, 300))]
        for _ in range(rng.randint(1, 30)):
            copy = [w if rng.random() > rng.choice([0, 0.01, 0.025]) else "edit" for w in words]
            texts.append(" ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    texts += ["one two", "One  two", "", "  ", None, None]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = components(len(sets), lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    least = {g: min(i for i, h in enumerate(group) if h == g) for g in group}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {i: (len(s), least[group[i]]) for i, s in enumerate(sets)}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_made_of_common_passages(spark):
    # Nearly all n-grams are frequent here, so only combinations of them find the links.
    rng = random.Random(8)
    passages = [[f"p{k}w{i}" for i in range(rng.randint(6, 30))] for k in range(12)]
    texts = []
    for _ in range(700):
        words = [w for k in sorted(rng.sample(range(12), rng.randint(1, 6))) for w in passages[k]]
        texts.append(words[rng.choice([0, 0, 2, 6]):] + [f"x{rng.random()}" for _ in range(rng.choice([0, 0, 1, 5]))])
    # A text and a longer copy whose only common rare n-gram is made frequent by 30 short texts.
    words = [f"v{i}" for i in range(35)]
    texts += [words[:29], words] + [words[i: i + 5] + [f"y{i}{k}"] for k in range(30) for i in (0, 12, 24)]
    sets = [{tuple(t[i: i + 5]) for i in range(max(1, len(t) - 4))} for t in texts]
    group = components(len(sets), lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    least = {}
    for i, g in enumerate(group):
        least.setdefault(g, i)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert found == {i: least[g] for i, g in enumerate(group)} and found[701] == 700


def test_finished_rounds_leave_no_tables(spark):
    folder = os.path.join(shared_dir(spark).removeprefix("file:"), "materialized")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    links = spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long")
    assert {r.component for r in linked_components(links).collect()} == {0}
    assert len(set(os.listdir(folder)) - before) == 1


def test_short_near_duplicates_with_one_common_prefix_member(spark):
    # Of the five n-grams by which these texts and their longer copies are found, only one is common.
    words = [[f"w{i}x{k}" for k in range(28)] for i in (1856, 5701, 5911)]
    texts = [" ".join(w[:size]) for w in words for size in (24, 28)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 4}


def test_near_duplicates_of_rows_repeated_as_a_whole(spark):
    words = [f"w{k}" for k in range(60)]
    rows = [(3, " ".join(words))] * 4 + [(5, " ".join(words[:55]))] * 3 + [(1, "another text of some seven words")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == [(1, 2, 1)] + [(3, 56, 3)] * 4 + [(5, 51, 3)] * 3


def test_texts_that_only_share_a_phrase_are_not_moved_in_pairs(spark, monkeypatch):
    # Each phrase is in ten texts, so it is rare enough to make all their pairs candidates.
    texts = [" ".join([f"p{i // 10}x{k}" for k in range(5)] + [f"t{i}x{k}" for k in range(10 + 7 * (i % 10))])
             for i in range(100)]
    texts.append(texts[9] + " more")
    moved, texts_of = [], ngram_join._texts_of
    monkeypatch.setattr(ngram_join, "_texts_of", lambda pairs, *rest: moved.append(pairs.count()) or texts_of(pairs, *rest))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert found == {i: i for i in range(100)} | {100: 9}
    assert sum(moved) < 10, moved


def test_short_comparison_rules_out_no_linked_pair():
    rng = np.random.default_rng(4)
    pairs, linked = [], []
    for n in [*range(1, 150), 511, 512, 513, 700, 1024, 1025, 1200]:
        for less in (n, n - n // 5, max(1, n - n // 5 - 1), n - n // 9):  # a part of the set, and as much exchanged
            whole = rng.integers(0, 1 << 63, 2 * n, dtype=np.uint64)
            for other in (whole[:less], np.concatenate([whole[:less], whole[n: 2 * n - less]])):
                common, union = less, n + len(other) - less
                if 100 * min(n, len(other)) >= 80 * max(n, len(other)):
                    pairs.append((whole[:n], other) if rng.random() < 0.5 else (other, whole[:n]))
                    linked.append(100 * common >= 80 * union)
            pairs.append((whole[:n], whole[n:]))
            linked.append(False)
    columns = [pa.array(range(len(pairs))), pa.array(range(len(pairs)))]
    columns += [pa.array([len(p[k]) for p in pairs]) for k in (0, 1)]
    columns += [pa.array([ngram_join.parities(p[k]).view(np.int64).tolist() for p in pairs]) for k in (0, 1)]
    batch = pa.record_batch(columns, names=["a", "b", "n_a", "n_b", "parities_a", "parities_b"])
    kept = set()
    for part in (batch.slice(0, 301), batch.slice(301)):
        kept |= {x for out in ngram_join._may_link(iter([part])) for x in out.column(0).to_pylist()}
    assert {i for i, x in enumerate(linked) if x} <= kept
    apart = [i for i, (a, b) in enumerate(pairs) if len(a) > 60 and not np.isin(a, b).any()]
    assert len(apart) > 300 and not kept & set(apart)


def test_similar_vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((20, 16))
    vectors = [(centres[rng.integers(20)] + rng.normal(0, 0.15, 16)).astype(np.float32).tolist() for _ in range(200)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0, 2.0], vectors[0]]
    usable = np.array(vectors)
    unit = usable / np.linalg.norm(usable, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    near = np.vstack([near, near[0]])
    near = np.hstack([near, near[:, :1]])
    group = components(201, lambda a, b: near[a, b])
    rows = [*enumerate(vectors), *((300 + i, v) for i, v in enumerate(odd))]
    found = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    ids = [*range(200), 305]
    for i, key in enumerate(ids):
        assert found[key].n_links == near[i].sum() - 1
        assert found[key].component_id == min(ids[k] for k in range(201) if group[k] == group[i])
    assert all(found[300 + i].n_links == 0 and found[300 + i].kept for i in range(5))


def test_counting_shingles_holds_little_more_than_their_names():
    parts, size = 16, 1 << 20
    rng = np.random.default_rng(5)
    names = [rng.integers(0, parts, size // 8, np.uint64) << np.uint64(32)
             | rng.integers(0, 1 << 18, size // 8, np.uint64) for _ in range(8)]
    expected = Counter(np.concatenate(names).tolist())
    list(ngram_join.packed_counts([names[0][:9]], parts))  # what is imported on first use does not count
    tracemalloc.start()
    try:
        rows = list(ngram_join.packed_counts(names, parts))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    found = Counter()
    for row in rows:
        low, counts = (np.frombuffer(row.column(i)[0].as_py(), np.uint32).tolist() for i in (1, 2))
        found.update({row.column(0)[0].as_py() << 32 | x: c for x, c in zip(low, counts, strict=True)})
    assert found == expected
    assert peak < 2 * 8 * size
