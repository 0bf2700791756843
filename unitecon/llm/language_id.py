"""Identify the language of texts with interpolated Kneser-Ney character models.

One model per language predicts each letter of a word, and its end, from up to three letters before
it. A text belongs to the language whose model needs the fewest bits per letter. Models are fitted on
a bounded sample of labelled documents and hold their n-grams as sorted hash arrays, shared by all
languages, so a batch of text is scored with a few binary searches. Equal words of a batch are
scored once.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitecon.llm.arrays import BLOCK, SpanHash, mixed, releasing, row_groups, text_bytes

ORDER = 4
# Labelled documents per language that a model is fitted on, on average; one in five calibrates.
SAMPLE = 2000
# A text is rejected when it needs so many more bits per letter than any held-back text of its language.
SLACK_BITS = 0.75
UNKNOWN = "und"
# Letters of text over which evidence counts in full; longer texts are not surer than this.
EVIDENCE = 40
_STEP = np.uint64(0x9FB21C651E98DF25)


@functools.cache
def _alphabet() -> np.ndarray:
    """Lower-case code point of every letter, 0 for other characters."""
    lower = np.zeros(0x110000, dtype=np.uint32)
    for i in range(0x110000):
        char = chr(i)
        if char.isalpha():
            folded = char.lower()
            lower[i] = ord(folded) if len(folded) == 1 else i
    return lower


def _extend(key: np.ndarray | np.uint64, symbol: np.ndarray) -> np.ndarray:
    return mixed(key * _STEP + symbol.astype(np.uint64) + np.uint64(1))


@dataclass
class Words:
    """The distinct words of some texts as symbols: each word's letters, then 0 for its end."""

    before: list[np.ndarray]  # symbols 0, 1, ... ORDER - 1 places back; 0 beyond the word's start
    first: np.ndarray  # each distinct word's first symbol
    size: np.ndarray
    word: np.ndarray  # distinct word of each occurrence
    row: np.ndarray  # text of each occurrence


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Runs of letters in UTF-8 texts that begin at ``offsets``."""
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    letters = np.append(_alphabet()[codes], np.uint32(0))
    inside = letters > 0
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    edges = begins[begins < len(codes)]
    start[edges] = inside[edges]
    start = np.flatnonzero(start)
    stop = np.flatnonzero(~inside)
    end = np.minimum(stop[np.searchsorted(stop, start)] if len(start) else start, np.append(start[1:], len(codes)))
    _, one, word = np.unique(SpanHash(letters.astype(np.uint64))(start, end), return_index=True, return_inverse=True)
    size = end[one] - start[one] + 1
    first = np.cumsum(size) - size
    place = np.arange(size.sum()) - np.repeat(first, size)
    at = np.repeat(start[one], size) + place
    last = np.repeat(size, size) - 1
    before = [np.where((place >= i) & (place - i < last), letters[at - i], 0) for i in range(ORDER)]
    return Words(before, first, size, word, np.searchsorted(begins, start, "right") - 1)


def count_ngrams(labelled: DataFrame) -> DataFrame:
    """Occurrences of each n-gram of the highest order by language, from ``lang, text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column(0).to_pylist()
            for name in set(languages):
                data, offsets = text_bytes(batch.column(1).filter(pa.array([x == name for x in languages])))
                found = split_words(data, offsets)
                times = np.repeat(np.bincount(found.word, minlength=len(found.size)), found.size)
                grams = pd.DataFrame({f"s{i}": s for i, s in enumerate(found.before)}).astype("int64").assign(n=times)
                grams = grams.groupby([f"s{i}" for i in range(ORDER)], as_index=False).n.sum()
                grams.insert(0, "lang", name)
                yield pa.RecordBatch.from_pandas(grams, preserve_index=False)

    symbols = [f"s{i}" for i in range(ORDER)]
    return labelled.select("lang", "text").mapInArrow(
        releasing(run), "lang string, " + ", ".join(f"{s} long" for s in symbols) + ", n long").groupBy(
        "lang", *symbols).agg(F.sum("n").alias("n"))


@dataclass
class Models:
    """Character models of several languages over common sorted arrays of n-gram hashes."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]  # by order: hashes, log2 probability for each language
    contexts: list[tuple[np.ndarray, np.ndarray]]  # by order: hashes, log2 weight of the next lower order
    unseen: float
    limits: np.ndarray | None = None  # by language: most bits per letter of a text that is accepted

    def bits(self, before: list[np.ndarray]) -> np.ndarray:
        """Bits that each language needs for each symbol."""
        keys, contexts = [_extend(np.uint64(0), before[0])], [np.uint64(0)]
        for i in range(1, ORDER):
            keys.append(_extend(keys[-1], before[i]))
            contexts.append(_extend(contexts[-1], before[i]))
        out = np.zeros((len(before[0]), len(self.languages)))
        left = np.arange(len(out))
        for order in range(ORDER, 0, -1):
            at, found = _look_up(self.grams[order - 1][0], keys[order - 1][left])
            out[left[found]] -= self.grams[order - 1][1][at[found]]
            left = left[~found]
            if order > 1 and len(left):
                at, found = _look_up(self.contexts[order - 1][0], contexts[order - 1][left])
                out[left[found]] -= self.contexts[order - 1][1][at[found]]
        out[left] -= self.unseen
        return out

    def text_bits(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bits per symbol of each text by language, and its number of symbols."""
        rows = len(offsets) - 1
        found = split_words(data, offsets)
        total, size = np.zeros((rows, len(self.languages))), np.zeros(rows)
        if len(found.word):
            word_bits = np.add.reduceat(self.bits(found.before), found.first)
            size = np.bincount(found.row, found.size[found.word], rows)
            for i in range(len(self.languages)):
                total[:, i] = np.bincount(found.row, word_bits[found.word, i], rows)
        return total / np.maximum(size, 1)[:, None], size


def _look_up(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def fit(counts: pd.DataFrame) -> Models:
    """Kneser-Ney estimates from the output of ``count_ngrams``.

    Lower orders count the different letters seen before an n-gram in place of its occurrences, except
    at the start of words, where nothing can come before. Each order's discount is ``n1 / (n1 + 2 n2)``,
    from the numbers of n-grams seen once and twice.
    """
    languages = sorted(counts.lang.unique())
    symbols = [f"s{i}" for i in range(ORDER)]
    by_order, table = {ORDER: counts}, counts
    for order in range(ORDER - 1, 0, -1):
        same = table.groupby(["lang", *symbols[:order]]).n.agg(["sum", "size"]).reset_index()
        starts = same[symbols[order - 1]] == 0 if order > 1 else np.zeros(len(same), bool)
        table = same.assign(n=np.where(starts, same["sum"], same["size"])).drop(columns=["sum", "size"])
        by_order[order] = table
    unseen = 1 / (2 + 2 * counts.s0.nunique())
    grams, contexts = [], [(np.zeros(0, np.uint64), np.zeros((0, len(languages))))]
    for order in range(1, ORDER + 1):
        wide = by_order[order].pivot_table(index=symbols[:order], columns="lang", values="n", fill_value=0
                                           ).reindex(columns=languages, fill_value=0)
        count = wide.to_numpy(float)
        once, twice = (count == 1).sum(0), (count == 2).sum(0)
        discount = np.clip((once + 0.5) / (once + 2 * twice + 1), 0.1, 0.95)
        back = [wide.index.get_level_values(i).to_numpy() for i in range(order)]
        key = context = np.uint64(0)
        for i in range(order):
            lower_key, key = key, _extend(key, back[i])
            context = _extend(context, back[i]) if i else context
        context = np.broadcast_to(context, len(key))
        groups, member = np.unique(context, return_inverse=True)
        total, kinds = np.zeros((2, len(groups), len(languages)))
        np.add.at(total, member, count)
        np.add.at(kinds, member, count > 0)
        weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        if order == 1:
            lower = unseen
        else:
            lower = 2.0 ** grams[-1][1][_look_up(grams[-1][0], lower_key)[0]]
            contexts.append((groups, np.log2(weight)))
        chance = np.maximum(count - discount, 0) / np.maximum(total, 1)[member] + weight[member] * lower
        sort = np.argsort(key)
        grams.append((key[sort], np.log2(chance[sort])))
    return Models(languages, grams, contexts, float(np.log2(unseen)))


def _classify(models: Models):
    names = np.array([*models.languages, UNKNOWN], dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            best, score, least, letters = [], [], [], []
            for a, b in row_groups(offsets, BLOCK // 4):
                bits, size = models.text_bits(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a])
                pick = bits.argmin(1)
                low = bits[np.arange(len(bits)), pick]
                odds = np.exp2(-(bits - low[:, None]) * np.minimum(size, EVIDENCE)[:, None]).sum(1)
                best.append(np.where(size > 0, pick, len(names) - 1))
                score.append(np.where(size > 0, 1 / odds, 0.0))
                least.append(low)
                letters.append(size)
            best, score, least, letters = (np.concatenate(x) if x else np.zeros(0) for x in (best, score, least, letters))
            best = best.astype(int)
            rejected = letters == 0
            if models.limits is not None:
                slack = 1 + 2 / np.sqrt(np.maximum(letters, 1))  # short texts vary more
                rejected |= least > np.append(models.limits, 0)[best] * slack
            yield pa.record_batch([batch.column(0), pa.array(names[best], pa.string()), pa.array(score, pa.float64()),
                                   pa.array(least, pa.float64()), pa.array(rejected)],
                                  names=["id", "lang_pred", "score", "bits", "rejected"])
    return run


def fit_languages(labelled: DataFrame, sample: int = SAMPLE) -> Models:
    """Fit models on about ``sample`` documents of each language in ``lang, text``.

    The documents are chosen by a hash of their text, so every run picks the same. A fifth of them is
    held back to learn how many bits per letter real texts of a language need; texts that need clearly
    more than all of those are rejected later. Rows with null in either column are ignored. Only n-gram
    counts of the sample reach the driver, whatever the size of the input.
    """
    usable = labelled.where("lang is not null and text is not null")
    rates = usable.groupBy("lang").agg((F.lit(float(sample)) / F.count("*")).alias("rate"))
    drawn = F.xxhash64("text")
    chosen = usable.join(F.broadcast(rates), "lang").where(F.pmod(drawn, F.lit(1_000_000)) < F.col("rate") * 1_000_000)
    held = F.pmod(F.shiftright(drawn, 24), F.lit(5)) == 0
    counts = count_ngrams(chosen.where(~held)).toPandas()
    if counts.empty:
        return Models([], [], [], 0.0)
    models = fit(counts)
    seen = chosen.where(held).select("lang", "text").mapInArrow(
        releasing(_classify(models)), "id string, lang_pred string, score double, bits double, rejected boolean")
    limits = {r.lang_pred: r.most for r in seen.where("not rejected and id = lang_pred").groupBy("lang_pred").agg(
        F.max("bits").alias("most")).collect()}
    widest = max(limits.values(), default=np.inf)
    models.limits = np.array([limits.get(name, widest) for name in models.languages]) + SLACK_BITS
    return models


def identify_language(docs: DataFrame, models: Models, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns one row per input row: the id column, ``lang_pred``, ``score`` (0 to 1, the share of the
    chosen language in the models' odds), ``bits`` per letter and ``rejected`` (no language fits). Texts
    that are null or have no letters give ``und``, score 0 and are rejected, as are all texts if no
    labelled document was available. Repeated rows and null ids are predicted like any other.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if not models.languages:
        return rows.select(F.col("id").alias(id_col), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(0.0).alias("bits"), F.lit(True).alias("rejected"))
    return rows.mapInArrow(releasing(_classify(models)), f"id {kind}, lang_pred string, score double, bits double, rejected boolean"
                           ).withColumnRenamed("id", id_col)
