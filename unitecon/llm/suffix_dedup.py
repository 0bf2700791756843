"""Remove byte strings that repeat anywhere in a corpus, found by sorting suffixes.

Only text around places where documents with a common anchor differ has to be sorted. Spark brings
the pieces with one anchor together, so equal strings always meet in one task, and each task sorts
the suffixes of its share with a difference cover of the residues modulo 3: suffixes at positions
1 and 2 modulo 3 are named by triples, the names are tripled again until they cover a whole window,
and the remaining suffixes are merged in through the name that follows them. Any two positions
are both followed by a sampled one at the same distance, so all equal strings become neighbours in
one of the merged orders, where their bytes are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitecon.llm.arrays import SpanHash, text_bytes
from unitecon.llm.repeats import Windows, by_window, merged, repeated_spans, with_text

ANCHOR = 48
# An anchor with more different pieces than this is resolved by counting windows over all tasks,
# which bounds what one task holds.
MOST_KINDS = 20_000
SHARE = 4 << 20


def _units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return data, offsets


def _anchor_rank(values: np.ndarray) -> np.ndarray:
    rank = np.full(len(values), np.uint64(2**64 - 1))
    at = np.arange(max(0, len(values) - ANCHOR + 1))
    rank[: len(at)] = SpanHash(values)(at, at + ANCHOR)
    return rank


def byte_windows(length: int) -> Windows:
    return Windows(length, _units, _anchor_rank, first=0, last=length - ANCHOR, before=0, after=ANCHOR)


def _names(order: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Dense ranks, from 1, of the keys' rows; ``order`` sorts them."""
    new = np.zeros(len(order), dtype=bool)
    for key in keys:
        key = key[order]
        new[1:] |= key[1:] != key[:-1]
    names = np.empty(len(order), dtype=np.int64)
    names[order] = np.cumsum(new) + 1
    return names


def repeated_starts(text: np.ndarray, valid: np.ndarray, length: int) -> np.ndarray:
    """Flags the ``valid`` positions whose next ``length`` bytes also start at another valid one."""
    size = len(text)
    padded = np.concatenate([text, np.zeros(3 * length + 32, np.uint8)])
    eight = np.zeros(size + 3 * length, dtype=np.uint64)  # eight bytes as one number that sorts like them
    for i in range(8):
        eight = eight << np.uint64(8) | padded[i: i + len(eight)]
    sampled = np.flatnonzero(np.arange(size) % 3)
    names = np.zeros(size + 3 * length, dtype=np.int64)
    keys = (eight[sampled], eight[sampled + 8], eight[sampled + 16])
    names[sampled] = _names(np.lexsort(keys[::-1]), *keys)
    covered = 24
    while covered < length:
        # Names of a triple that starts here; distances are multiples of 3, so all its parts are sampled.
        second, third = (names[sampled + i * covered] for i in (1, 2))
        keys = (names[sampled] << np.int64(32) | second, third)
        names[sampled] = _names(np.lexsort(keys[::-1]), *keys)
        covered *= 3
    found = np.zeros(size, dtype=bool)
    place = np.flatnonzero(valid)
    rest = place % 3
    for residues, ahead in (((1, 2), 0), ((0, 1), 1), ((0, 2), 2)):
        at = place[(rest == residues[0]) | (rest == residues[1])]
        key = names[at + ahead]
        for i in range(ahead):
            key = key | padded[at + i].astype(np.int64) << np.int64(32 + 8 * (ahead - 1 - i))
        at = at[np.argsort(key, kind="stable")]
        one, other = at[:-1], at[1:]
        for i in [*range(0, length - 7, 8), length - 8]:  # compare the neighbours' bytes
            same = eight[one + i] == eight[other + i]
            one, other = one[same], other[same]
        found[one] = found[other] = True
    return found


def _cut(window: int):
    """The bytes of every listed piece."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            pieces = batch.column(2).flatten()
            counts = np.diff(batch.column(2).offsets.to_numpy())
            start, n = (pieces.field(i).to_numpy(zero_copy_only=False) for i in range(2))
            row = np.repeat(np.arange(len(batch)), counts)
            raw = data.tobytes()
            content = [raw[a:b] for a, b in zip((offsets[row] + start).tolist(),
                                                (offsets[row] + start + n - 1 + window).tolist(), strict=True)]
            yield pa.record_batch([pieces.field(3), batch.column(0).take(pa.array(row)), pieces.field(0),
                                   pieces.field(1), pieces.field(2), pa.array(content, pa.binary())],
                                  names=["anchor", "key", "start", "n", "known", "content"])
    return run


def _sorted_shares(window: int):
    """Sort suffixes of runs of whole anchor groups; input rows are ordered by anchor."""
    def resolve(part: pa.Table) -> pa.RecordBatch:
        content = part.column("content").combine_chunks()
        lengths = np.array([len(x) for x in content.to_pylist()], dtype=np.int64)
        text = np.frombuffer(b"".join(content.to_pylist()), dtype=np.uint8)
        n, start, key = (part.column(c).to_numpy() for c in ("n", "start", "key"))
        begin = np.cumsum(lengths) - lengths
        edge = np.zeros(len(text) + 1, dtype=np.int32)
        np.add.at(edge, begin, 1)
        np.add.at(edge, begin + n, -1)
        found = repeated_starts(text, np.cumsum(edge)[:-1] > 0, window)
        known = part.column("known").to_numpy()
        # Runs of repeated starts; runs of different pieces never touch.
        change = np.diff(np.concatenate([[False], found, [False]]).astype(np.int8))
        first, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        piece = np.searchsorted(begin, first, "right") - 1
        keep = ~known[piece]
        first, end, piece = first[keep], end[keep], piece[keep]
        shift = start[piece] - begin[piece]
        return pa.record_batch([pa.array(key[piece]), pa.array(first + shift), pa.array(end - 1 + window + shift)],
                               names=["key", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.column(5).nbytes for b in held) < SHARE:
                continue
            table = pa.Table.from_batches(held)
            anchors = table.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchors != anchors[-1], False)) if anchors[0] == anchors[-1] else int(
                np.flatnonzero(anchors != anchors[-1])[-1]) + 1
            if cut:
                yield resolve(table.slice(0, cut))
                held = table.slice(cut).combine_chunks().to_batches()
        if held:
            yield resolve(pa.Table.from_batches(held))
    return run


def by_suffix(texts: DataFrame, open_pieces: DataFrame, how: Windows) -> DataFrame:
    """Resolve open pieces by sorting suffixes among the pieces of each anchor."""
    few = with_text(texts, open_pieces.where(F.col("kinds") <= MOST_KINDS)).mapInArrow(
        _cut(how.length), "anchor long, key long, start long, n int, known boolean, content binary")
    few = few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _sorted_shares(how.length), "key long, start long, end long")
    many = open_pieces.where(F.col("kinds") > MOST_KINDS)
    return few if many.isEmpty() else few.union(by_window(texts, many, how))


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        out: list[list] = [[], [], [], []]
        for row, spans in enumerate(batch.column(2)):
            raw, at, parts, removed = data[offsets[row]: offsets[row + 1]].tobytes(), 0, [], 0
            runs = merged(*(spans.values.field(i).to_numpy(zero_copy_only=False) for i in range(2))
                          ) if spans.is_valid else ([], [])
            for start, end in zip(*runs, strict=True):
                parts.append(raw[at:start])
                removed, at = removed + int(end - start), end
            parts.append(raw[at:])
            for column, value in zip(out, (b"".join(parts), len(raw), removed, len(runs[0])), strict=True):
                column.append(value)
        yield pa.record_batch([batch.column(0), pa.array(out[0], pa.binary()),
                               *(pa.array(x, pa.int64()) for x in out[1:])],
                              names=["id", "kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          window: int = 200) -> DataFrame:
    """Drop every byte covered by a ``window``-byte string that also starts anywhere else.

    Texts are UTF-8 bytes; strings never cross documents, overlaps count, and a document can repeat
    itself. Strings are judged on the input. Returns one row per input row: the id column, ``kept``
    (remaining bytes, which need not be valid UTF-8), ``n_bytes``, ``n_removed`` and ``n_spans``
    (maximal removed runs); other columns are not read. Null texts are empty. Repeated rows and rows
    with a null id are documents like any other.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn(
        "key", F.xxhash64("id", "text"))
    spans = repeated_spans(rows.select("key", "text"), byte_windows(window), by_suffix)
    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.join(spans, "key", "left").select("id", "text", "spans").mapInArrow(
        _without_spans, f"id {id_type}, kept binary, n_bytes long, n_removed long, n_spans long"
    ).withColumnRenamed("id", id_col)
