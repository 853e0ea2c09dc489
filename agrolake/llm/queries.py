"""Named jobs over a folder of corpus tables; each takes (session, folder) and returns a DataFrame.

The vocabulary files that encoding and scoring need are read from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.llm import bpe, chat, embeddings, infilling, lattice, mixing, passages, simhash, sketches, tries, urls, warc
from agrolake.llm import quality as rules
from agrolake.llm.common import words
from agrolake.session import work_dir

URL_RULES = [
    urls.UrlRule("org/", "allow"),
    urls.UrlRule("example.org/es/", "block"),
    urls.UrlRule("example.org/en/1", "block"),
    urls.UrlRule("com/fr/", "allow"),
    urls.UrlRule("com/de/", "block"),
]
#: SimHash of near-duplicate documents: words per shingle and bits that may differ.
SHINGLE, MAX_BITS = 4, 4
ARCHIVE_DATE = "2025-01-01T00:00:00Z"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sized(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, their words, and ``odds``: longer documents are somewhat preferred."""
    docs = docs.withColumn("size", F.size(words(F.col("text"))).cast("long"))
    return docs.withColumn("odds", F.log1p("size"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document goes into a mix in which sources weigh 1, 2, 3 in turn."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix(sized(docs).drop("text"), mixing.cyclic_weights, weight="odds")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Digests of conversations and their trained text, read back from the formatted form."""
    out = chat.format_chat(conversations)
    damaged = F.raise_error(F.lit("a formatted conversation does not read back as its source"))
    turns = F.when(F.col("identical"), chat.parse(F.col("formatted"))).otherwise(damaged)
    out = out.withColumn("turns", turns).withColumn(
        "loss", chat.loss_text(F.col("formatted"), F.col("loss_spans"))
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return out.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as a WARC record, written to archives and read back from them."""
    pages = _table(spark, folder, "pages")
    archive = work_dir(spark, "warc")
    warc.write_archives(pages, archive, ARCHIVE_DATE, shard_bytes=16 << 20, roll_bytes=1 << 20)
    return warc.read_archives(spark, archive).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def text_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a subword model trained on four fifths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = lattice.score_texts(docs, held_out, vocabulary("piece_bpe_32k.model"))
    return scored.withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that stand in an earlier place."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    kept = F.sha2(F.array_join(words(F.col("text")), " "), 256)
    return passages.cut_repeats(docs).select("doc_id", "n_words", "n_removed", kept.alias("kept_sha256"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near-duplicates."""
    marks = simhash.fingerprints(_table(spark, folder, "documents"), shingle=SHINGLE)
    return simhash.near_duplicates(marks, MAX_BITS).select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    judged = urls.url_filter(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's near-duplicates: how many, in which group, and whether it stays."""
    return embeddings.near_duplicates(_table(spark, folder, "embeddings")).select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return encoded_digests(docs)


def encoded_digests(docs: DataFrame) -> DataFrame:
    file = vocabulary("byte_bpe_50k.json")
    tokens = bpe.encode(docs, file).drop("text")
    return bpe.decode(tokens, file).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality measures and whether it passes the rules."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    judged = rules.quality(docs)
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), "kept", "failed_rules",
    )


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling gaps, with digests of the result and of the text restored."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    made = infilling.fill_in_middle(docs, seed=7)
    return made.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def sketch_report(rows: DataFrame) -> DataFrame:
    """Fingerprints of texts and of edited versions, and how like they are to each other and to the next text."""
    marked = rows.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        *(sketches.sketch(c).alias(c) for c in ("text", "edited", "next_text")),
    )
    return marked.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        sketches.as_text(F.col("text")).alias("fingerprint"),
        sketches.as_text(F.col("edited")).alias("edited_fingerprint"),
        sketches.containment(F.col("text"), F.col("edited")).alias("near_edited"),
        sketches.containment(F.col("text"), F.col("next_text")).alias("near_next"),
    )


def opening_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct opening of the conversations: who shares it, what follows it and what sharing saves."""
    trie = tries.prefix_trie(turns, conversations)
    digests = tries.id_digests(trie.ends).select(F.struct("high", "low").alias("node"), "digest")
    return trie.nodes.join(digests, "node", "left").select(
        F.col("conv").alias("conv_id"),
        "depth",
        F.col("parent_conv").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
