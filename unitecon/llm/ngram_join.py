"""Link documents whose sets of word n-grams overlap, by prefixes of rare tokens and token combinations.

All n-grams have one common order, from rare to frequent. Let a text's prefix be its first
``n - ceil(0.8 * n) + 1`` n-grams. Two linked texts share an n-gram that lies in both prefixes, so

* if the first one they share is rare, an index of the rare n-grams in each prefix finds them;
* if it is frequent, they share frequent n-grams only. Prefixes are then extended until the texts must have
  two neighbouring ones in common: each text has fewer n-grams of its own than there are gaps between the
  common ones. An index of such pairs finds them.

In the second case, no more than a text's frequent n-grams can be common, which rules out most texts that
merely share a passage. A group of the index with few texts gives all its pairs. A larger one is first
compared through one text, so a large family of near copies costs a few comparisons per text; then all its
pairs that are still apart are compared.

The more texts there are, the more of them share some n-gram by chance, and such candidates grow faster than the
texts. So candidates first meet as short bit strings: each n-gram flips one bit, so texts differ in at least as
many n-grams as bits. Only pairs that this does not rule out get their texts, and are verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitecon.llm.arrays import BLOCK, SpanHash, mixed, release_unused, releasing, row_groups, signed, text_bytes, words
from unitecon.llm.graph import Scratch, components

SHINGLE = 5
PERCENT = 80
# Class of an n-gram: whole binary logarithm of the number of texts that hold it. From FREQUENT on it is
# frequent. Groups of more texts than GROUP are first compared through one of them.
FREQUENT = 4
GROUP = 16
# Every task gets the classes of at most so many n-grams, 9 bytes each. Where more of them repeat, the
# lowest classes count as one. That changes the order, not the result.
KNOWN = 1 << 18
# Bytes of text whose n-grams one task counts, and n-grams that a task collects before it counts them.
COUNTED = 1 << 24
COLLECTED = 1 << 21
# Documents to compare are broadcast by key up to this number, and joined by shuffle beyond it.
BROADCAST = 1 << 20
# N-grams of texts kept for further comparisons of a task.
REMEMBERED = 1 << 22


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Sorted hashes of each row's distinct shingles, and a hash of its whole word sequence.

    Words are compared with A-Z in lower case. A row of fewer words than a shingle is one shingle.
    """
    tokens, first = words(data, offsets, lower=True)
    spans = SpanHash(tokens)
    at = np.arange(max(0, len(tokens) - SHINGLE + 1))
    shingles = spans(at, at + SHINGLE)
    whole = spans(first[:-1], first[1:])
    for row, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
        if b - a >= SHINGLE:
            yield np.unique(shingles[a: b - SHINGLE + 1]), whole[row]
        else:
            yield whole[row: row + 1] if b > a else whole[:0], whole[row]


def _sets(column: pa.Array) -> Iterator[tuple[int, int, list[tuple[np.ndarray, int]]]]:
    data, offsets = text_bytes(column)
    for first, last in row_groups(offsets, BLOCK // 4):
        block = offsets[first: last + 1]
        yield first, last, list(shingle_sets(data[block[0]: block[-1]], block - block[0]))


def _names(shingles: np.ndarray, parts: int) -> np.ndarray:
    """Short names by which shingles are counted: a part and 32 bits within it."""
    return (shingles >> np.uint64(32)) % np.uint64(parts) << np.uint64(32) | shingles & np.uint64(0xFFFFFFFF)


def packed_counts(names: list[np.ndarray], parts: int) -> Iterator[pa.RecordBatch]:
    """How often each name occurs, one row per part. Empties ``names``.

    They are sorted in place and counted part by part, so a task holds little more than the names themselves.
    """
    held = np.concatenate(names)
    names.clear()
    held.sort()
    cuts = np.searchsorted(held, np.arange(parts + 1, dtype=np.uint64) << np.uint64(32)).tolist()
    for part, (a, b) in enumerate(pairwise(cuts)):
        if a < b:
            distinct, counts = np.unique(held[a:b], return_counts=True)
            yield pa.record_batch([
                pa.array([part], pa.int64()), pa.array([distinct.astype(np.uint32).tobytes()], pa.binary()),
                pa.array([counts.astype(np.uint32).tobytes()], pa.binary())], names=["part", "low", "counts"])


def shingle_classes(texts: DataFrame, scratch: Scratch) -> tuple[int, np.ndarray, np.ndarray]:
    """Names of the most frequent shingles of all texts in ascending order, and their classes."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // COUNTED + 1

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, held = [], 0
        for batch in batches:
            for _, _, sets in _sets(batch.column(0)):
                names.append(_names(np.concatenate([s for s, _ in sets]), parts))
                held += len(names[-1])
                if held > COLLECTED:
                    yield from packed_counts(names, parts)
                    held = 0
        if held:
            yield from packed_counts(names, parts)

    def total_counts(key: tuple, table: pa.Table) -> pa.Table:
        release_unused()
        # One value for a name and its count, so that they are sorted together and in place.
        both = np.concatenate([
            np.frombuffer(low.as_buffer(), np.uint32).astype(np.uint64) << np.uint64(32)
            | np.frombuffer(counts.as_buffer(), np.uint32)
            for low, counts in zip(table.column("low"), table.column("counts"), strict=True)])
        both.sort()
        low = (both >> np.uint64(32)).astype(np.uint32)
        first = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
        both &= np.uint64(0xFFFFFFFF)
        counts = np.add.reduceat(both, first)
        again = counts > 2
        return pa.table({"name": key[0].as_py() << 32 | low[first[again]].astype(np.int64),
                         "class": np.log2(counts[again]).astype(np.int8)})

    partials = texts.mapInArrow(releasing(partial), "part long, low binary, counts binary")
    counted = scratch.save(partials.groupBy("part").applyInArrow(total_counts, "name long, class byte"), texts=True)
    sizes = {r["class"]: r["count"] for r in counted.groupBy("class").count().collect()}
    least = 64
    while least > 0 and sum(c for k, c in sizes.items() if k >= least - 1) <= KNOWN:
        least -= 1
    known = counted.where(F.col("class") >= least).orderBy("name").toPandas()
    return parts, known["name"].to_numpy().astype(np.uint64), known["class"].to_numpy().astype(np.int64)


def parities(shingles: np.ndarray) -> np.ndarray:
    """Bits that tell whether an odd number of shingles falls on them, as 64-bit words.

    There are as many bits as shingles, rounded up to a power of two. So half as many bits for the same shingles
    are the first half of the words XOR the second.
    """
    width = max(64, 1 << (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def index_entries(sets: list[np.ndarray], classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Set number and token of all index entries, and each set's number of frequent shingles.

    ``classes`` holds the class of every shingle of the sets, in their order. Tokens for pairs of frequent
    shingles are odd, others even.
    """
    n = np.array([len(s) for s in sets], dtype=np.int64)
    own = np.repeat(np.arange(len(sets)), n)
    order = np.argsort(own * 64 + classes, kind="stable")
    shingles, frequent = np.concatenate(sets)[order], classes[order] >= FREQUENT
    place = np.arange(len(own)) - np.repeat(np.cumsum(n) - n, n)
    prefix = n - -(-PERCENT * n // 100) + 1
    count = np.bincount(own[frequent], minlength=len(sets))
    single = (place < prefix[own]) & ~frequent
    # A partner has at most n / 0.8 n-grams, so the gaps between its own and this text's suffice here.
    extended = (n - count < prefix)[own] & frequent & (place < (2 * prefix + n // 4)[own])
    alone = extended & (n == 1)[own]
    paired = np.flatnonzero(extended[:-1] & extended[1:] & (own[:-1] == own[1:]))
    pairs = mixed(shingles[paired] * np.uint64(3) + shingles[paired + 1])
    kept = single | alone
    one = np.uint64(1)
    return np.concatenate([own[kept], own[paired]]), np.concatenate([shingles[kept] & ~one, pairs | one]), count


def _indexed(parts: int, known: np.ndarray, classes: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, found in _sets(batch.column(2)):
                sets, nodes = [s for s, _ in found], np.array([w for _, w in found], dtype=np.uint64)
                names = _names(np.concatenate(sets), parts)
                at = np.minimum(np.searchsorted(known, names), max(len(known) - 1, 0))
                own = np.where(known[at] == names, classes[at], 0) if len(known) else np.zeros(len(names), np.int64)
                row, token, frequent = index_entries(sets, own)
                # Equal texts of a block have equal entries; the first one's will do.
                _, earliest = np.unique(nodes, return_index=True)
                kept = np.isin(row, earliest)
                order = np.argsort(row[kept], kind="stable")
                ends = np.concatenate([[0], np.cumsum(np.bincount(row[kept], minlength=len(sets)))]).astype(np.int32)
                bits = [parities(s) for s in sets]
                bit_ends = np.cumsum([0, *map(len, bits)]).astype(np.int32)
                yield pa.record_batch([
                    *(batch.column(i).slice(first, last - first) for i in range(2)), signed(nodes),
                    pa.array([len(s) for s in sets], pa.int64()), pa.array(frequent),
                    pa.ListArray.from_arrays(pa.array(ends), signed(token[kept][order])),
                    pa.ListArray.from_arrays(pa.array(bit_ends), signed(np.concatenate(bits)))],
                    names=["id", "key", "node", "n", "frequent", "tokens", "parities"])
    return run


def _may_link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of ``a, b, n_a, n_b, parities_a, parities_b`` whose bits differ in no more places than linked sets can.

    Of each pair, one set has at most 1.25 times as many shingles as the other, so at most twice as many bits.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        n = batch.column(2).to_numpy() + batch.column(3).to_numpy()
        sizes = [batch.column(i).value_lengths().to_numpy().astype(np.int64) for i in (4, 5)]
        size = np.minimum(*sizes)
        first = np.cumsum(size) - size
        row = np.repeat(np.arange(len(size)), size)
        place = np.arange(len(row)) - first[row]
        bits = np.zeros(len(row), np.uint64)
        for i, own in enumerate(sizes):
            values = batch.column(4 + i).flatten().to_numpy().view(np.uint64)
            at = (np.cumsum(own) - own)[row] + place
            bits ^= values[at]
            longer = (own > size)[row]
            bits[longer] ^= values[at[longer] + size[row[longer]]]
        differ = np.add.reduceat(np.bitwise_count(bits).astype(np.int64), first)
        yield pa.record_batch([batch.column(0), batch.column(1)], names=["a", "b"]).filter(
            pa.array((100 + PERCENT) * differ <= (100 - PERCENT) * n))


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of ``a, b, text_a, text_b`` that link."""
    known: dict[int, np.ndarray] = {}
    held = 0

    def shingles(node: int, text: pa.Scalar) -> np.ndarray:
        nonlocal held
        if node not in known:
            if held > REMEMBERED:
                known.clear()
                held = 0
            data = np.frombuffer(text.as_buffer() or b"", dtype=np.uint8)
            known[node] = next(shingle_sets(data, np.array([0, len(data)])))[0]
            held += len(known[node])
        return known[node]

    for batch in batches:
        a, b = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        keep = []
        for i, (x, y) in enumerate(zip(a, b, strict=True)):
            one, other = shingles(x, batch.column(2)[i]), shingles(y, batch.column(3)[i])
            common = len(np.intersect1d(one, other, assume_unique=True))
            keep.append(100 * common >= PERCENT * (len(one) + len(other) - common))
        yield pa.record_batch([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _pairs(some: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs with a common token that are still apart and may link, each once.

    Both sides have ``token, node, n, most, component``, of which ``most`` bounds what a text can share.
    """
    sides = [df.select("token", *(F.col(c).alias(f"{c}_{k}") for c in ("node", "n", "most", "component")))
             for df, k in ((some, "a"), (others, "b"))]
    common = F.least("most_a", "most_b")
    fits = 100 * common >= PERCENT * (F.col("n_a") + F.col("n_b") - common)
    one, other = sides[0].alias("one"), sides[1].alias("other")
    return one.join(other, (F.col("one.token") == F.col("other.token")) & (
        F.col("component_a") != F.col("component_b")) & fits).select(
        F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def _texts_of(pairs: DataFrame, keys: DataFrame, rows: DataFrame, scratch: Scratch) -> DataFrame:
    """``node, text`` of the texts in ``pairs``, each once. Only these are read out of ``rows`` and moved."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = scratch.save(keys.select("node", "key").join(nodes, "node"))
    size = wanted.count()
    texts = scratch.save(rows.select("key", "text").join(
        F.broadcast(wanted) if size <= BROADCAST else wanted, "key").select("node", "text"))
    # Only rows that are repeated as a whole give a text twice.
    return texts if texts.count() == size else scratch.save(texts.dropDuplicates(["node"]))


def _links(index: DataFrame, keys: DataFrame, rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Links that connect all texts of the index that links connect at all.

    ``index`` has ``token, node, n, most, df``, and ``keys`` has a row's key, ``n`` and ``parities`` for each
    node. Of a large group, the text with the largest share of frequent shingles is compared with all others.
    Then all texts outside the component that has most of the group are compared with those of other components.
    """
    def verified(pairs: DataFrame) -> DataFrame:
        own = Scratch(scratch.spark)
        bits = [keys.select(*(F.col(c).alias(name) for c, name in (
            ("node", k), ("n", f"n_{k}"), ("parities", f"parities_{k}")))) for k in "ab"]
        pairs = own.save(pairs.join(bits[0], "a").join(bits[1], "b").select(
            "a", "b", "n_a", "n_b", "parities_a", "parities_b").mapInArrow(releasing(_may_link), "a long, b long"))
        texts = _texts_of(pairs, keys, rows, own)
        sides = [texts.select(F.col("node").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab"]
        links = scratch.save(pairs.join(sides[0], "a").join(sides[1], "b").select(
            "a", "b", "text_a", "text_b").mapInArrow(releasing(_verified), "a long, b long"), texts=True)
        own.clear()
        return links

    index = index.withColumn("component", F.col("node"))
    few, groups = index.where(F.col("df") <= GROUP), index.where(F.col("df") > GROUP)
    hubs = groups.groupBy("token").agg(F.max(F.struct(
        (F.col("most") / F.col("n")).alias("share"), "node", "n", "most", "component")).alias("hub"), F.min("n").alias("least"))
    hubs = scratch.save(hubs)
    found = verified(_pairs(few, few).union(_pairs(groups, hubs.select("token", "hub.*"))).distinct())

    # Texts that could not even link with the shortest one of their group are through.
    open_ = groups.drop("component").join(hubs.select("token", "least"), "token").where(
        100 * F.col("most") >= PERCENT * (F.col("n") + F.col("least") - F.col("most")))
    placed = scratch.save(open_.join(components(found).withColumnRenamed("id", "node"), "node", "left").withColumn(
        "component", F.coalesce("component", "node")))
    largest = placed.groupBy("token", "component").agg(F.count("*").alias("c")).groupBy("token").agg(
        F.max(F.struct("c", "component")).alias("main"), F.count("*").alias("components")).where("components > 1")
    placed = placed.join(largest.select("token", "main.component").withColumnRenamed("component", "main"), "token")
    return found.union(verified(_pairs(placed.where("component <> main"), placed)))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked by 80 % or more common shingles of five words.

    Returns one row per input row: the id column, ``n_shingles`` (distinct ones) and ``component_id``, the
    smallest id reachable by links. Texts that are null or have no words have no shingles and link with
    nothing; texts of fewer than five words are one shingle. Repeated rows are copies of each other.
    Other columns are not read.
    """
    scratch = Scratch(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("key"),
                       F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    counts, entries, shared_entries = (Scratch(docs.sparkSession) for _ in range(3))
    classes = shingle_classes(rows.select("text"), counts)
    counts.clear()
    indexed = entries.save(rows.mapInArrow(
        releasing(_indexed(*classes)), f"id {kind}, key long, node long, n long, frequent long, tokens array<long>, "
        "parities array<long>"), texts=True)
    tokens = indexed.select("node", "n", "frequent", F.explode("tokens").alias("token")).select(
        "token", "node", "n", F.when(F.col("token") % 2 == 0, F.col("n")).otherwise(F.col("frequent")).alias("most"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("c")).where("c > 1").select("token")
    index = shared_entries.save(tokens.join(shared, "token").distinct())
    sets = scratch.save(indexed.select("id", "key", "node", "n", "parities"))
    entries.clear()
    df = index.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    index = scratch.save(index.join(df, "token"))
    shared_entries.clear()

    keys = scratch.save(sets.join(index.select("node").distinct(), "node").groupBy("node", "n", "parities").agg(
        F.min("key").alias("key")))
    groups = components(_links(index, keys, rows, scratch)).withColumnRenamed("id", "node")

    linked = scratch.save(sets.select("id", "n", "node").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node")))
    lowest = linked.where("n > 0").groupBy("component").agg(F.min("id").alias("component_id"))
    result = Scratch(docs.sparkSession).save(linked.join(
        lowest, (linked.component == lowest.component) & (linked.n > 0), "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))
    scratch.clear()
    return result
