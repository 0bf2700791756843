"""Count the tokens of texts under a word-level byte-pair vocabulary, without building the tokens.

A text is cut into words, and each distinct word of a block is merged once. All words lie in one ragged
array of symbols with the rank of every neighbouring pair. In each round every word applies its pair of
lowest rank, all words at the same time, until none has a pair left; what survives are its tokens.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitecon.llm.arrays import row_groups, text_bytes

# How vocabularies of this kind split lower-case ASCII text. A line feed ends a chunk, a carriage return
# stands for an added token.
ASCII_WORDS = re.compile(r"\n|\r|'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+", re.ASCII)
WORD_END = "</w>"
# Bytes of text whose distinct words are merged together.
BLOCK = 1 << 24
_NONE = np.int32(2**31 - 1)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where it is one, else from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class WordVocabulary:
    """Merges of a vocabulary in the ``tokenizers`` JSON format whose words end in ``</w>``."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids, merges = content["model"]["vocab"], content["model"]["merges"]
        characters = byte_characters()
        self.inner = np.array([ids[c] for c in characters], dtype=np.int64)
        self.last = np.array([ids[c + WORD_END] for c in characters], dtype=np.int64)
        self.longest = max(len(token.removesuffix(WORD_END)) for token in ids)
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in pairs], dtype=np.int64)
        added = [re.escape(token["content"]) for token in content.get("added_tokens", ())]
        self.added = re.compile("|".join(sorted(added, key=len, reverse=True)) or r"(?!)")
        tokenizer = Tokenizer.from_file(path)
        self.normalize, self.split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self.bytes_of = {ord(c): b for b, c in enumerate(characters)}

    def pair_ranks(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Rank of each symbol's pair with the next one of the same word."""
        keys = symbols[:-1] << 32 | symbols[1:]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = (self.keys[at] == keys) & (word[:-1] == word[1:])
        return np.append(np.where(known, self.ranks[at], _NONE), _NONE)

    def symbol_counts(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokens of each word; ``data`` holds the bytes of all words, none of them empty.

        A merge can only be forestalled by merges that build a token next to it, so in words longer than
        the longest token the lowest rank of a part and its two neighbours decides, not that of the
        whole word.
        """
        ends = np.cumsum(lengths)
        symbols = self.inner[data]
        symbols[ends - 1] = self.last[data[ends - 1]]
        word = np.repeat(np.arange(len(lengths)), lengths)
        counts = lengths.copy()
        ranks = self.pair_ranks(symbols, word) if len(word) else np.zeros(0, np.int32)
        while len(word):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            place = np.arange(len(word)) - np.repeat(first, np.diff(np.append(first, len(word))))
            part = np.flatnonzero(place % self.longest == 0)
            lowest = np.minimum.reduceat(ranks, part)
            around = lowest.copy()
            beside = word[part[1:]] == word[part[:-1]]
            around[1:][beside] = np.minimum(around[1:], lowest[:-1])[beside]
            around[:-1][beside] = np.minimum(around[:-1], lowest[1:])[beside]
            size = np.diff(np.append(part, len(word)))
            hit = (ranks != _NONE) & (ranks == np.repeat(around, size))
            # Overlapping equal pairs (of one repeated symbol) merge from the left, every other one.
            begins = np.append(True, ranks[1:] != ranks[:-1])
            start = np.maximum.accumulate(np.where(begins, np.arange(len(word)), 0))
            missed = np.cumsum(~hit)
            hit &= ((np.arange(len(word)) - start) % 2 == 0) & (missed == missed[start]) & hit[start]
            at = np.flatnonzero(hit)
            symbols[at] = self.merged[ranks[at]]
            np.subtract.at(counts, word[at], 1)
            left = np.zeros(len(lengths), dtype=bool)
            left[word[part[lowest != _NONE]]] = True
            keep = left[word]
            keep[at + 1] = False
            symbols, word = symbols[keep], word[keep]
            ranks = self.pair_ranks(symbols, word) if len(word) else ranks[:0]
        return counts

    def words(self, chunks: list[str]) -> tuple[list[bytes], np.ndarray]:
        """Words of chunks without ASCII white space, and each word's chunk. An added token is a ``\\r``."""
        joined = self.added.sub("\r", "\n".join(chunks))
        if joined.isascii():
            found = ASCII_WORDS.findall(joined.lower())
            ends = np.fromiter((w == "\n" for w in found), bool, len(found))
            return [w.encode() for w in found if w != "\n"], np.cumsum(ends)[~ends]
        found, owner = [], []
        for i, chunk in enumerate(joined.split("\n")):
            if chunk.isascii():
                new = [w.encode() for w in ASCII_WORDS.findall(chunk.lower())]
            else:
                new = []
                for k, part in enumerate(chunk.split("\r")):
                    new += [b"\r"] * (k > 0)
                    new += [w.translate(self.bytes_of).encode("latin-1") for w, _ in self.split(self.normalize(part))]
            found += new
            owner += [i] * len(new)
        return found, np.array(owner, dtype=np.int64)

    def chunk_counts(self, chunks: list[str]) -> np.ndarray:
        """Tokens of each chunk of text without ASCII white space."""
        found, owner = self.words(chunks)
        distinct = pa.array(found, pa.large_binary()).dictionary_encode()
        kinds = distinct.dictionary
        data, offsets = text_bytes(kinds.cast(pa.large_binary()).view(pa.large_string()))
        added = pc.equal(kinds, b"\r").to_numpy(zero_copy_only=False)
        counts = self.symbol_counts(data, np.diff(offsets))
        counts[added] = 1
        return np.bincount(owner, counts[distinct.indices.to_numpy()], len(chunks)).astype(np.int64)


@functools.cache
def word_vocabulary(path: str) -> WordVocabulary:
    return WordVocabulary(path)


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens that the ``tokenizers`` library finds in each text, without begin and end tokens.

    ``vocabulary`` is the path of its JSON file on every executor. Added tokens that a text spells out count
    as one token each. Returns one row per input row: the id column, ``n_bytes`` (UTF-8) and ``n_tokens``.
    Null and empty texts have none. Other columns are not read, and nothing is shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = word_vocabulary(vocabulary)
        for batch in batches:
            _, offsets = text_bytes(batch.column(1))
            for first, last in row_groups(offsets, BLOCK):
                texts = batch.column(1).slice(first, last - first).cast(pa.large_string()).fill_null("")
                chunks = pc.ascii_split_whitespace(texts)
                distinct = chunks.flatten().dictionary_encode()
                counts = merges.chunk_counts(distinct.dictionary.to_pylist())[distinct.indices.to_numpy()]
                before = np.concatenate([[0], np.cumsum(counts)])
                ends = np.concatenate([[0], np.cumsum(pc.list_value_length(chunks).to_numpy())])
                yield pa.record_batch([batch.column(0).slice(first, last - first), pa.array(np.diff(offsets[first: last + 1])),
                                       pa.array(np.diff(before[ends]))], names=["id", "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)
