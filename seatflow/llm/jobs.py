"""Ready-made text jobs: each takes (spark, folder) and works on the whole
``documents`` table below the folder, with the other tables it names."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatflow.llm import (decontamination, jaccard_join, language, mixing, near_duplicates, quality_rules, repeated_passages,
                          secrets, sharding, site_quality, token_alignment, toxicity)
from seatflow.llm.samples import fold


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes seen before:
    doc_id, n_bytes, n_removed, n_spans and kept_sha256 of the remaining bytes."""
    found = repeated_passages.remove_repeated_passages(_read(spark, folder, "documents"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and similarity."""
    return decontamination.find_benchmark_passages(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def detect_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them: doc_id,
    held_out (not learned from), lang_pred and score."""
    docs = _read(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = language.fit_languages(docs.where(~held_out))
    return language.detect_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """16 shards with equally many documents that keep equal texts together:
    doc_id, size, text_crc32, law, shard, slot and grown_shard (null, as this law
    says nothing about further shards)."""
    return sharding.shard_documents(_read(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document; the trusted
    part of the corpus are documents labelled as good."""
    return quality_rules.judge_quality(_read(spark, folder, "documents"), _read(spark, folder, "labels"))


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document from its text and from its host and path, which
    come from crawled ``pages`` where there is one."""
    sites = site_quality.page_sites(_read(spark, folder, "pages"))
    return site_quality.classify_quality(_read(spark, folder, "documents"), sites, _read(spark, folder, "labels"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels: doc_id,
    held_out (not learned from), score and predicted (1 from one half on)."""
    docs = _read(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    lexicon = toxicity.fit_lexicon(docs, _read(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mix of all sources in which small sources
    weigh more than by size."""
    return mixing.mix_sources(_read(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are 85 % similar:
    doc_id, n_shingles, component_id and kept (true for one of each group)."""
    return near_duplicates.group_near_duplicates(_read(spark, folder, "documents"), words=3, percent=85)


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of each pattern, a digest of the pattern
    matches, and all spans as text, such as ``hex:10:42``."""
    docs = _read(spark, folder, "documents")
    found = secrets.find_secrets(docs, secrets.fit_tagger(docs))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "tagged")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def join_similar(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by a similarity of 80 % of their five-word shingles: doc_id,
    n_shingles and component_id."""
    return jaccard_join.join_similar(_read(spark, folder, "documents"))


def align_tokenizers(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers overlap in every document; their files
    lie in ``tokenizers``, by default the folder that TOKENIZER_DIR names."""
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokenizers(
        _read(spark, folder, "documents"), os.path.join(files, "byte_bpe_50k.json"), os.path.join(files, "piece_bpe_32k.model"))
