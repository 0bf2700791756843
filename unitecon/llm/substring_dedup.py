"""Remove word passages that repeat anywhere in a corpus, found by recompression.

Recompression renames a text in rounds: first tokens inside runs of one token, then pairs of
neighbouring tokens. Names are hashes of what they stand for, so all documents get the same names
without a dictionary, and equal passages get equal names everywhere except near their ends. The
names of the last round anchor the search for repeats; the passages found are then verified word
by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitecon.llm.arrays import mixed, words
from unitecon.llm.repeats import Windows, merged, repeated_spans

ROUNDS = 2
# Names that may differ at either end of equal passages: up to two in each round, of 1 and 2 words.
MARGIN = 2 * (2**ROUNDS - 1)
LONGEST = 2**ROUNDS
_NEVER = np.uint64(2**64 - 1)


def recompressed(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names after the last round and the position of each name's first token."""
    names, start = tokens, np.arange(len(tokens))
    for turn in range(ROUNDS):
        same = names[1:] == names[:-1]
        run = np.append(same, False) | np.insert(same, 0, False) if len(names) else same
        names = mixed(names + np.uint64(2 * turn + 1) + run.astype(np.uint64))
        left = (names >> np.uint64(40)) & np.uint64(1) == 0  # a name is always a left or always a right half
        pair = np.zeros(len(names), dtype=bool)
        pair[:-1] = left[:-1] & ~left[1:] & ~run[:-1] & ~run[1:] if len(names) else pair[:-1]
        joined = names.copy()
        joined[:-1][pair[:-1]] = mixed(names[:-1] * np.uint64(3) + names[1:])[pair[:-1]]
        keep = np.ones(len(names), dtype=bool)
        keep[1:] = ~pair[:-1]
        names, start = joined[keep], start[keep]
    return names, start


def _anchor_rank(tokens: np.ndarray) -> np.ndarray:
    names, start = recompressed(tokens)
    rank = np.full(len(tokens), _NEVER)
    rank[start] = mixed(names)
    return rank


def word_windows(length: int) -> Windows:
    if length < 2 * MARGIN + 2 * LONGEST:
        raise ValueError(f"windows need at least {2 * MARGIN + 2 * LONGEST} words")
    last = length - MARGIN - LONGEST
    return Windows(length, words, _anchor_rank, first=MARGIN, last=last,
                   before=MARGIN - 1, after=MARGIN + LONGEST - 1)


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, total, removed = [], [], []
        for text, spans in zip(batch.column(1), batch.column(2), strict=True):
            found = (text.as_py() or "").encode().split()
            total.append(len(found))
            parts, at = [], 0
            for start, end in _merged_spans(spans):
                parts += found[at:start]
                at = end
            parts += found[at:]
            removed.append(len(found) - len(parts))
            kept.append(b" ".join(parts).decode())
        yield pa.record_batch([batch.column(0), pa.array(kept, pa.string()), pa.array(total, pa.int64()),
                               pa.array(removed, pa.int64())], names=["id", "kept_text", "n_words", "n_removed"])


def _merged_spans(spans: pa.Scalar) -> list[tuple[int, int]]:
    if not spans.is_valid:
        return []
    both = (spans.values.field(i).to_numpy(zero_copy_only=False) for i in range(2))
    return list(zip(*(x.tolist() for x in merged(*both)), strict=True))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 35) -> DataFrame:
    """Drop every word covered by ``window`` consecutive words that also start anywhere else.

    Words are runs of characters other than space and 0x09-0x0D and are compared as they are.
    Windows are judged on the input, overlaps count, and a document can repeat itself. Returns one
    row per input row: the id column, ``kept_text`` (remaining words joined by one space),
    ``n_words`` and ``n_removed``; other columns are not read. Null and empty texts have no words
    and an empty ``kept_text``. Repeated rows and rows with a null id are documents like any other,
    so a repeated row's text of at least ``window`` words goes completely.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn(
        "key", F.xxhash64("id", "text"))
    spans = repeated_spans(rows.select("key", "text"), word_windows(window))
    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.join(spans, "key", "left").select("id", "text", "spans").mapInArrow(
        _without_spans, f"id {id_type}, kept_text string, n_words long, n_removed long").withColumnRenamed("id", id_col)
