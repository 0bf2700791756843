"""Turn raw documents into packed training sequences.

Five stages run in order, each on the result of the one before, which is written as Parquet and read
again: drop texts in no known language, drop exact copies, keep one document of each group of near
copies, mix sources to target weights, and pack what remains into sequences of tokens. A stage that is
repeated after a failure starts from the last written table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitecon.llm.exact_dedup import exact_duplicates
from unitecon.llm.graph import saved
from unitecon.llm.language_id import fit_languages, identify_language
from unitecon.llm.mixing import mix_sources
from unitecon.llm.ngram_join import near_duplicates
from unitecon.llm.packing import pack_documents
from unitecon.session import is_plain_table, remove_now, shared_dir

ROW = "corpus_row"
# Dropped rows are broadcast up to this number, 16 bytes each, and joined by shuffle beyond it.
BROADCAST = 1 << 20


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents with a key that also tells repeated ids apart, ordered like ``doc_id``.

    They are written once and read from there: row numbers follow how a scan is split, so two scans of
    ``docs`` could give one number to different documents.
    """
    return saved(docs.withColumn(ROW, F.struct("doc_id", F.monotonically_increasing_id().alias("row"))))


def _placed(docs: DataFrame) -> DataFrame:
    """Documents with a key made of ``doc_id`` and the row's place in its file.

    Places are the same in every scan, so a plain table needs no numbered copy of its texts. Anything
    else, such as the result of a join, is written first.
    """
    if not is_plain_table(docs):
        docs = saved(docs)
    place = docs.metadataColumn("_metadata")
    return docs.withColumn(ROW, F.struct("doc_id", F.xxhash64(place["file_path"]).alias("file"),
                                         place["row_index"].alias("row")))


def _without(placed: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents that are not dropped. Few dropped rows go to every task, so that no texts are shuffled."""
    rows = saved(dropped.select(F.col(f"{ROW}.file").alias("dropped_file"), F.col(f"{ROW}.row").alias("dropped_row")), texts=True)
    rows = F.broadcast(rows) if rows.count() <= BROADCAST else rows
    return placed.join(rows, (F.col(f"{ROW}.file") == F.col("dropped_file")) & (
        F.col(f"{ROW}.row") == F.col("dropped_row")), "left_anti").drop(ROW)


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose text fits one of the languages that the labelled documents have."""
    placed = _placed(docs)
    models = fit_languages(placed.select("lang", "text"))
    return _without(placed, identify_language(placed, models, id_col=ROW).where("rejected"))


def without_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of equal texts, the document with the largest id."""
    placed = _placed(docs)
    return _without(placed, exact_duplicates(placed, id_col=ROW).where("not kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id."""
    placed = _placed(docs)
    return _without(placed, near_duplicates(placed, id_col=ROW).where(F.col("component_id") != F.col(ROW)))


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; a part of at least half a document counts as whole."""
    numbered = _numbered(docs)
    taken = mix_sources(numbered, id_col=ROW).where("2 * taken >= size and size > 0").select(
        F.col(f"{ROW}.row").alias("chosen_row"), F.round(F.col("taken") / F.col("size")).cast("int").alias("chosen_times"))
    repeated = numbered.join(taken, F.col(f"{ROW}.row") == F.col("chosen_row"))
    return repeated.withColumn("chosen_times", F.explode(F.sequence(F.lit(1), "chosen_times"))).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every piece of every document, and its place in sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("language identification", known_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("source mixing", mixed_sources),
    ("sequence packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder. Each stage's table goes once the next one is written."""
    folder = os.path.join(shared_dir(spark), f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if number:
            remove_now(spark, f"{folder}/{number - 1}")
    return docs
