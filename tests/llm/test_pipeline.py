"""Stages of the corpus pipeline on small made-up documents."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from unitecon.llm.graph import BATCH_ROWS, TEXTS, saved


def in_changing_order(docs):
    """The same documents, in another order each time they are read."""
    def run(batches):
        rows = pa.Table.from_batches(batches)
        yield from rows.take(np.random.default_rng().permutation(len(rows))).combine_chunks().to_batches()
    return docs.coalesce(1).mapInArrow(run, docs.schema)


def test_stages_keep_the_chosen_documents_when_rows_change_places(spark):
    texts = [" ".join(f"w{i}x{k}" for k in range(40)) for i in range(60)]
    rows = [(i, texts[i % 60], "web") for i in range(120)]
    docs = in_changing_order(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    exact = corpus_pipeline.without_copies(spark, docs, "").collect()
    assert sorted(r.doc_id for r in exact) == list(range(60, 120))
    near = corpus_pipeline.without_near_copies(spark, docs, "").collect()
    assert sorted(r.doc_id for r in near) == list(range(60))
    mixed = corpus_pipeline.mixed_sources(spark, docs, "").collect()
    assert Counter(r.doc_id for r in mixed) == Counter(range(120))


def test_stages_tell_repeated_rows_of_a_table_apart(spark, scratch_dir):
    texts = [" ".join(f"w{i % 20}x{k}" for k in range(40)) for i in range(40)]
    rows = [(i % 10, text, "own column") for i, text in enumerate(texts)]
    made = spark.createDataFrame(rows, "doc_id long, text string, _metadata string").repartition(4)
    made.write.parquet(f"{scratch_dir}/docs")
    table = spark.read.parquet(f"{scratch_dir}/docs")
    twice = table.withColumn("time", F.explode(F.array(F.lit(1), F.lit(2)))).drop("time")
    for docs in (table, twice, made):
        for stage in (corpus_pipeline.without_copies, corpus_pipeline.without_near_copies):
            kept = stage(spark, docs, "")
            assert kept.columns == docs.columns
            assert sorted(r.text for r in kept.collect()) == sorted(set(texts))


def test_packed_sequences_hold_their_tokens(spark):
    texts = ["a few words", "long text " * 3000, "", None, "a few words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = corpus_pipeline.packed(spark, docs, "").collect()
    assert all(len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in rows)
    assert {r.doc_id for r in rows} == set(range(5)) and max(r.piece for r in rows) > 0


def test_rows_of_known_languages_do_not_pass_through_python(spark, scratch_dir):
    words = {"en": "the house with many windows stands near river".split(),
             "de": "das haus mit vielen fenstern steht nahe fluss".split()}
    rows = [(i % 50, lang, " ".join(words[lang][(i * k) % 8] for k in range(1, 20)))
            for i in range(100) for lang in words] + [(7, "en", None), (8, None, "123 456"), (None, "de", "")]
    spark.createDataFrame(rows, "doc_id long, lang string, text string").write.parquet(f"{scratch_dir}/docs")
    docs = spark.read.parquet(f"{scratch_dir}/docs")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter(rows[:200])
    assert "InArrow" not in kept._jdf.queryExecution().toString()


def test_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.num_rows])], names=["size"])

    before = spark.conf.get(BATCH_ROWS)
    docs = spark.range(2 * TEXTS + 500, numPartitions=1)
    found = saved(docs.mapInArrow(sizes, "size long"), texts=True)
    assert sorted(r.size for r in found.collect()) == [500, TEXTS, TEXTS]
    assert spark.conf.get(BATCH_ROWS) == before
