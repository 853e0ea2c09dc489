"""From raw documents to training tokens, in five stages.

Each stage takes (session, documents, folder of tables) and returns a DataFrame, which ``run`` writes
as Parquet and hands to the next. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.llm import bpe, mixing, passages, quality, simhash
from agrolake.llm.common import own_ids, stored
from agrolake.llm.queries import MAX_BITS, SHINGLE, sized, vocabulary


#: The columns that operations read; they see the others as one, so that no name can clash.
READ = ("doc_id", "text", "source")


def packed(docs: DataFrame) -> DataFrame:
    return docs.select(*READ, F.struct(*(c for c in docs.columns if c not in READ)).alias("__others"))


def unpacked(rows: DataFrame, docs: DataFrame, **new: Column) -> DataFrame:
    """``rows`` with the columns of ``docs`` as they were before ``packed``, or as ``new`` has them."""
    own = {c: F.col(c) if c in READ else F.col("__others")[c] for c in docs.columns}
    return rows.select(*(column.alias(c) for c, column in (own | new).items()))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality.passing(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    Every row is a document, also where ids are missing or repeated.
    """
    numbered, key = own_ids(docs, "doc_id", F.xxhash64("text"))
    groups = simhash.near_duplicates(simhash.fingerprints(numbered, key, shingle=SHINGLE), MAX_BITS)
    others = stored(groups.where("id != component").select(F.col("id").alias(key)), "near-duplicates")
    return numbered.join(others, key, "left_anti").select(*docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stand in an earlier place; those with nothing left go."""
    cut = passages.cut_repeats(packed(docs)).where("n_removed < n_words or n_words = 0")
    return unpacked(cut, docs, n_chars=F.length("text").cast(docs.schema["n_chars"].dataType))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mixing.mix(sized(packed(docs)), mixing.cyclic_weights, weight="odds").where("copies > 0")
    return unpacked(mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))), docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with whether they decode to its text."""
    coded = bpe.encode_checked(docs.select("doc_id", "lang", "source", "text"), vocabulary("byte_bpe_50k.json"))
    return coded.select(
        "doc_id", "lang", "source", "coded.ids", (F.length("coded.ids") / 4).cast("long").alias("n_tokens"), "coded.exact"
    )


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of the table ``documents`` after all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
