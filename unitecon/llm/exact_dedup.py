"""Find documents with equal text by refining groups: length, then a prefix hash, then a full hash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitecon.llm.graph import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX = 64


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     hash_all: bool = False) -> DataFrame:
    """Group documents whose texts are equal when A-Z are lower-cased.

    Texts are grouped by length, groups of more than one by the hash of their first characters, and
    only texts that still share a group are hashed in full. ``hash_all`` hashes the others as well,
    for callers that want a fingerprint of every text.

    Returns one row per input row: the id column, ``keep_id`` (largest id of the group),
    ``group_size``, ``kept`` and ``text_sha256`` (null for texts not hashed). Null texts count as
    empty. Exactly one row of each group is kept: of repeated ids any one, and null ids are lowest.
    Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.octet_length(text).alias("length"),
                       F.xxhash64(F.translate(F.substring(text, 1, PREFIX), UPPER, LOWER)).alias("prefix"))
    lengths = rows.groupBy("length").agg(F.count("*").alias("c")).where("c > 1").select("length")
    prefixes = rows.join(lengths, "length").groupBy("length", "prefix").agg(
        F.count("*").alias("c")).where("c > 1").select("length", "prefix", F.lit(True).alias("open"))
    marked = rows.join(prefixes, ["length", "prefix"], "left")
    wanted = marked if hash_all else marked.withColumn("text", F.when(F.col("open"), F.col("text")))
    hashed = saved(wanted.select("id", "open", F.sha2(F.translate("text", UPPER, LOWER), 256).alias("text_sha256")).withColumn(
        "row", F.monotonically_increasing_id()))
    groups = hashed.where("open").groupBy("text_sha256").agg(
        F.count("*").alias("n"), F.max(F.struct("id", "row")).alias("last")).where("n > 1")
    found = hashed.join(groups, "text_sha256", "left")
    return found.select(
        F.col("id").alias(id_col), F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("last.id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (F.col("n").isNull() | (F.col("row") == F.col("last.row"))).alias("kept"), "text_sha256")
