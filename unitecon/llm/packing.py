"""Pack tokenised documents into training sequences of fixed length."""

from __future__ import annotations

import functools
import json
import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitecon.llm.arrays import release_unused, releasing, row_groups, text_bytes

# Words, numbers, punctuation and white space as byte-level BPE vocabularies of this family split them.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LENGTH = 2048
# Documents that are packed together. Each group leaves a few sequences partly filled.
GROUP = 20_000
# Bytes of text that are packed together, which bounds the memory of a group.
GROUP_BYTES = 1 << 27
# The same where token ids go with them, and rows of a result that are handed back at once.
GROUP_BYTES_WITH_IDS = 1 << 24
RETURNED = 1000


@functools.cache
def byte_level_encoding(vocabulary: str):
    """An encoder for a byte-level BPE vocabulary in the ``tokenizers`` JSON format.

    Such files write each byte as a printable character: itself where it is one, else the next
    character from U+0100 on. Ids follow the order of merges, so they serve as ranks. Added tokens are
    kept apart: where a text holds one, it becomes that single id.
    """
    import tiktoken

    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}
    with open(vocabulary, encoding="utf-8") as file:
        model = json.load(file)
    special = {token["content"]: token["id"] for token in model.get("added_tokens", ())}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@functools.cache
def text_encoder(vocabulary: str) -> Callable[[str], Sequence[int]]:
    """Token ids of a text. The fast encoder gives up on white space of a million characters or so."""
    fast = functools.partial(byte_level_encoding(vocabulary).encode, allowed_special="all")

    def encode(text: str) -> Sequence[int]:
        try:
            return fast(text)
        except ValueError:
            from tokenizers import Tokenizer

            return Tokenizer.from_file(vocabulary).encode(text, add_special_tokens=False).ids

    return encode


def token_pieces(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 length: int = LENGTH, end_id: int = 0, with_ids: bool = True) -> DataFrame:
    """Token ids of each document followed by ``end_id``, cut into pieces of at most ``length``.

    Only documents that do not fit are cut; all their pieces but the first have full length. Returns
    per piece ``id, piece, start, length, ids_crc32`` (of the ids as little-endian 32-bit numbers) and,
    on demand, ``ids``. Null and empty texts give one piece with ``end_id`` alone.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in row_groups(text_bytes(batch.column(1))[1]):
                yield batch.slice(first, last - first)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(vocabulary)
        for batch in blocks(batches):
            row, piece, start, size, crc, kept = ([] for _ in range(6))
            for i, text in enumerate(batch.column(1).to_pylist()):
                ids = np.array([*encode(text or ""), end_id], dtype="<u4")
                first = len(ids) % length or length
                cuts = [0, *range(first, len(ids) + 1, length)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    for column, value in ((row, i), (piece, k), (start, a), (size, b - a),
                                          (crc, zlib.crc32(ids[a:b].tobytes()))):
                        column.append(value)
                    if with_ids:
                        kept.append(ids[a:b].astype(np.int32))
            columns = [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                       *(pa.array(x, pa.int64()) for x in (start, size, crc))]
            yield pa.record_batch([*columns, pa.array(kept, pa.list_(pa.int32()))] if with_ids else columns,
                                  names=["id", "piece", "start", "length", "ids_crc32", "ids"][: len(columns) + with_ids])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        releasing(run), f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def sum_of_squares_bins(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each size, placed in the given order.

    ``gaps[g]`` counts the open bins with ``g`` free. Moving a bin from gap ``g`` to ``g - size``
    changes the sum of squared counts by ``2 * (gaps[g - size] - gaps[g] + 1)``, a new bin by
    ``2 * gaps[capacity - size] + 1``. Each size goes where the sum becomes smallest; of equal places to
    the fullest bin.
    """
    gaps = np.zeros(capacity + 1, dtype=np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, used = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64), 0
    for i, size in enumerate(sizes.tolist()):
        best, least = capacity, 2 * int(gaps[capacity - size]) + 1 if size < capacity else 0
        if size < capacity:
            change = np.where(gaps[size:capacity] > 0, 2 * (gaps[: capacity - size] - gaps[size:capacity] + 1), 1 << 60)
            change[0] = 1 - 2 * gaps[size] if gaps[size] else 1 << 60  # a full bin counts no more
            at = int(change.argmin())
            if change[at] <= least:
                best = at + size
        if best == capacity:
            bin_, used = used, used + 1
        else:
            bin_ = open_bins[best].pop()
            gaps[best] -= 1
        bins[i], offsets[i] = bin_, capacity - best
        if best > size:
            gaps[best - size] += 1
            open_bins[best - size].append(bin_)
    return bins, offsets


def pack(pieces: DataFrame, groups: int, length: int = LENGTH) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in a sequence of at most ``length`` tokens.

    Pieces are dealt at random into ``groups`` that are packed independently, longest first. A
    sequence is filled from offset 0 without gaps. All columns are returned.
    """
    def one(group: tuple, table: pa.Table) -> pa.Table:
        release_unused()
        rows = table.select(["length", "ids_crc32", "id", "piece"]).to_pandas().sort_values(
            ["length", "ids_crc32", "id", "piece"], ascending=[False, True, True, True])
        bins, offsets = sum_of_squares_bins(rows["length"].to_numpy(), length)
        packed = table.drop_columns("pack_group").take(pa.array(rows.index.to_numpy())).append_column(
            "sequence_id", pa.array(bins * groups + group[0].as_py())).append_column("offset", pa.array(offsets))
        return pa.Table.from_batches(packed.to_batches(max_chunksize=RETURNED), packed.schema)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInArrow(one, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                   length: int = LENGTH, with_ids: bool = False) -> DataFrame:
    """Tokenise documents and pack them into as few sequences as the heuristic finds.

    Returns ``token_pieces`` with ``sequence_id`` and ``offset``, and with ``ids`` on demand. Repeated rows and null ids are packed
    like any other; other columns are not read.
    """
    rows, total = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()
    groups = max(1, -(-rows // GROUP), -(-total // (GROUP_BYTES_WITH_IDS if with_ids else GROUP_BYTES)))
    return pack(token_pieces(docs, vocabulary, id_col, text_col, length, with_ids=with_ids), groups,
                length).withColumnRenamed("id", id_col)
