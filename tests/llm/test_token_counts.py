"""Token counts against the tokenizers library."""

import os
import random

from tokenizers import Tokenizer

from unitecon.llm.token_counts import count_tokens, word_vocabulary

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PARTS = ["a", "aa", "hello", "The", "ab" * 20, "é", "É", "é", "ß", "Σ", "İ", "日本語", "😂" * 9, "'s", "'LL", "23", "½",
         "!!", "...", "-", " ", "\n", "\r", "\x1c", "\x85", "\xa0", " ", "\x00", "<|endoftext|>", "<|ENDOFTEXT|>", "हिन्दी"]


def test_counts_equal_the_library(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices(PARTS, k=rng.choice([1, 3, 20, 300]))) for _ in range(400)]
    texts += ["".join(rng.choices(letters, k=5000)) for letters in ("a", "ah", "abcdehlo", "😂😍é", ".!") for _ in range(3)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "null id"), (500, ""), (501, None), (502, " \n")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n_tokens string")
    library = Tokenizer.from_file(VOCABULARY)
    expected = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    assert sorted(map(str, map(tuple, count_tokens(docs, VOCABULARY).collect()))) == sorted(map(str, expected))
    assert count_tokens(docs.limit(0), VOCABULARY).count() == 0


def test_one_long_word(spark):
    word = "".join(random.Random(7).choices("abcdehlo", k=300_000))
    library = Tokenizer.from_file(VOCABULARY)
    counts = word_vocabulary(VOCABULARY).chunk_counts([word])
    assert counts.tolist() == [len(library.encode(word, add_special_tokens=False).ids)]
