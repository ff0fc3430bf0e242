"""Corpus jobs over stored tables: functions of ``(spark, tables_dir)``.

Each applies one operator to its whole table and reports its result with digests in
place of long texts.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (
    bpe,
    decontamination,
    language_id,
    near_duplicates,
    ngram_join,
    personal_data,
    quality_classifier,
    quality_rules,
    repeated_passages,
    sharding,
    url_filter,
)


def _read(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet").select(*columns)


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Every document's shard and slot by rendezvous hashing, and its shard with one more shard."""
    text = F.coalesce("text", F.lit(""))
    rows = _read(spark, tables_dir, "documents", "doc_id", "text").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.rendezvous_shard("doc_id", [1.0] * shards).alias("shard"),
        sharding.rendezvous_shard("doc_id", [1.0] * (shards + 1)).alias("grown_shard"),
    )
    numbered = sharding.number_within_shards(rows, "doc_id")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


SITE_RULES = (
    url_filter.site_rule("net/", "block"),
    url_filter.site_rule("example.net/en/", "allow"),
    url_filter.site_rule("example.com/de/", "block"),
    url_filter.site_rule("org/fr/", "allow"),
)


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block or allow every page by its address: site rules first, then patterns of pages without prose."""
    pages = _read(spark, tables_dir, "pages", "page_id", "url")
    judged = url_filter.judge_urls(pages, SITE_RULES + url_filter.PATTERN_RULES)
    site_rules = [rule.name for rule in SITE_RULES]
    return judged.select(
        "row.page_id",
        "found.host",
        "found.path",
        F.when(F.col("found.rule").isin(site_rules), F.col("found.rule")).alias("rule"),
        "found.verdict",
        F.col("found.rule").alias("matched_rule"),
    )


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document, whether it breaks a base rule, and whether it is kept."""
    docs = _read(spark, tables_dir, "documents", "doc_id", "text")
    forest = quality_rules.train_forest(docs, _read(spark, tables_dir, "labels", "doc_id", "quality"))
    judged = quality_rules.apply_quality_rules(docs, forest)
    return judged.select(
        "row.doc_id",
        *[f"found.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "found.base_failed",
        "found.kept",
        "found.path_length",
    )


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    docs = _read(spark, tables_dir, "documents", "doc_id", "text")
    found = decontamination.find_benchmark_passages(docs, _read(spark, tables_dir, "benchmark", "item_id", "text"))
    return found.select(
        "row.doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
        "found.spans",
    )


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near-duplicates and the one document of it that is kept."""
    return near_duplicates.group_near_duplicates(_read(spark, tables_dir, "documents", "doc_id", "text"))


def join_overlapping_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class under links between documents that share most of their four-word sequences."""
    joined = ngram_join.join_similar_texts(_read(spark, tables_dir, "documents", "doc_id", "text"))
    return joined.select("doc_id", F.col("n_ngrams").alias("n_shingles"), "component_id")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in repeated passages, and a digest of the others."""
    docs = _read(spark, tables_dir, "documents", "doc_id", "text")
    kept = repeated_passages.remove_repeated_passages(docs)
    digest = F.sha2(F.col("kept_text").cast("binary"), 256)
    return kept.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The content of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def tokenize_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text they decode to."""
    vocabulary = read_tokenizer(tokenizer_dir)
    coded = bpe.encode_and_decode(_read(spark, tables_dir, "documents", "doc_id", "text"), vocabulary)
    ids = F.array_join(F.col("found.ids").cast("array<string>"), ",")
    return coded.select(
        "row.doc_id",
        F.size("found.ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("found.text").cast("binary"), 256).alias("decoded_sha256"),
    )


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of what patterns match, and the places of all passages."""
    docs = _read(spark, tables_dir, "documents", "doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.train_tagger())
    spans = F.col("found.spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["base"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    def places(of: Column) -> Column:
        return F.array_join(F.transform(of, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = places(F.filter(spans, lambda s: s["base"]))
    return found.select(
        "row.doc_id",
        *[count(kind) for kind in personal_data.KINDS],
        F.sha2(base.cast("binary"), 256).alias("base_sha256"),
        places(spans).alias("spans"),
    )


def score_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document; one label in five is never learned from, so that it can test the scores."""
    docs = _read(spark, tables_dir, "documents", "doc_id", "text")
    labels = _read(spark, tables_dir, "labels", "doc_id", "quality").where(~quality_classifier.is_held_out("doc_id"))
    scored = quality_classifier.score_texts(docs, *quality_classifier.train_classifier(docs, labels))
    return scored.select(
        "row.doc_id",
        quality_classifier.is_held_out("row.doc_id").alias("held_out"),
        "found.score",
        (F.col("found.score") >= threshold).cast("int").alias("predicted"),
    )


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page, by a model of the documents whose language is known."""
    model = language_id.train_language_model(_read(spark, tables_dir, "documents", "text", "lang"))
    pages = _read(spark, tables_dir, "pages", "page_id", "url", "html")
    return language_id.identify_languages(pages, model).select("row.page_id", "found.*")
