"""The operations of this package applied to the ``documents`` table of a warehouse folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    alignment, bpe, credentials, merkle, neardup, neighbours, packing, passages, personal, quality, repetition, sharding,
    spelling, toxicity,
)
from marketlens.llm.labelled import remainder
from marketlens.session import table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def repetition_rules(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its repetition measures and whether the quality rules keep it."""
    return repetition.repetition_measures(table(spark, root, "documents"))


def fingerprint_edits(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint each document and an edited copy whose second half comes from the next document."""
    docs = table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = neighbours.with_next(docs, "doc_id", {"next_text": "text"})
    chars = F.length("text")
    half = F.floor(chars / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), chars - half), F.substring("next_text", F.lit(1), half))
    out = paired.select(
        "doc_id",
        chars.cast("long").alias("n_chars"),
        edited.alias("edited"),
        merkle.fingerprint_pair("text", "next_text").alias("p"),
    )
    return out.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        F.col("p.fingerprint").alias("fingerprint"),
        merkle.compared("edited", "p.fingerprint").alias("e"),
        F.col("p.near_next").alias("near_next"),
    ).select("doc_id", "n_chars", "edited_sha256", "fingerprint", "e.*", "near_next")


def pack_windows(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into windows of 4096 tokens; one row per piece with its ids' checksum."""
    path = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    pieces = packing.pack_documents(table(spark, root, "documents"), path, end_id=2)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def credential_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the credentials found, with a digest of the positions of the base kinds."""
    found = credentials.credential_spans(table(spark, root, "documents"))
    return found.withColumn("base_sha256", F.sha2("base_spans", 256)).drop("base_spans")


def bpe_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document by a rank file, decode the ids again, and return digests of both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    return bpe.encode_documents(table(spark, root, "documents"), ranks, decoded="text").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def mixture_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Deal all documents into shards of equal row counts that each hold the sources in proportion."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, root, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return sharding.assign_shards(rows, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """The passages that stand more than once in the documents, and which of them are removals."""
    return passages.repeated_spans(table(spark, root, "documents"), "text", "doc_id")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return neardup.near_duplicate_classes(table(spark, root, "documents"))


def _classified(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        *[c for c in scores.columns if c not in ("doc_id", "score")],
    )


def quality_votes(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for quality; a third of the ids is held out from learning."""
    held_out = remainder("doc_id", 3) == 1
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    return _classified(quality.quality_scores(docs, labels, "quality", ~held_out), held_out)


def toxicity_votes(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the ids is held out from learning."""
    held_out = remainder("doc_id", 5) == 0
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    return _classified(toxicity.toxicity_scores(docs, labels, "toxic", ~held_out), held_out)


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the personal data found, with a digest of the positions of proven kinds."""
    found = personal.personal_spans(table(spark, root, "documents"))
    return found.withColumn("base_sha256", F.sha2("base_spans", 256)).drop("base_spans")


def spelling_variants(spark: SparkSession, root: str, damage_every: int = 199) -> DataFrame:
    """Group the frequent words of all documents by spelling.

    One run of letters in ``damage_every``, chosen by a checksum of document
    and run, loses a letter first, which gives the texts a known share of typos.
    """
    runs = table(spark, root, "documents").select(
        F.col("doc_id").cast("string").alias("id"), F.explode(F.regexp_extract_all("text", F.lit(spelling.RUNS), F.lit(0))).alias("run")
    )
    word = spelling.lowered(F.col("run"))
    number = F.crc32(F.concat_ws(":", "id", "word").cast("binary"))
    words = runs.select("id", word.alias("word")).select(spelling.damaged(F.col("word"), number, damage_every).alias("word"))
    return spelling.spelling_variants(spelling.word_counts(words))


def tokenizer_alignment(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the tokens of a byte-level BPE and of a piece tokenizer in every document."""
    paths = [tokenizer_file(n, tokenizer_dir) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return alignment.align_documents(table(spark, root, "documents"), *paths)
