"""Clean a document table for language-model training, stage by stage.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)`` and returns the rows that
the next one reads; all but the last return the columns of ``documents``. ``tables_dir`` also holds the
``labels`` and ``benchmark`` tables that some steps need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import bpe, decontamination, near_duplicates, personal_data, quality_rules
from eventide.llm.jobs import read_tokenizer
from eventide.session import materialize


def _with_text(changed: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with their new text, and its length where the table has one."""
    text = F.col("found.text")
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return changed.select(*[new[c].alias(c) if c in new else F.col(f"row.`{c}`") for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    forest = quality_rules.train_forest(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality_rules.apply_quality_rules(docs, forest).where("found.kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, the one with the smallest ``doc_id``.

    Rows are near-duplicates if their texts share at least 80% of their shingles, whatever their ``doc_id``:
    different texts under one all stay, and rows without one are compared too. Texts without words stay.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    # Written once, so that a row has the same key wherever it is read.
    keyed = materialize(docs.select(F.monotonically_increasing_id().alias("key"), row), "keyed")
    texts = keyed.select("key", "row.text")
    groups = near_duplicates.group_near_duplicates(texts, "key", percent=80).select("key", "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    firsts = keyed.select("key", "row.doc_id").join(groups, "key").groupBy("component_id").agg(F.min(order).alias("first"))
    return keyed.join(firsts.select("first.key"), "key", "left_semi").select("row.*")


def cut_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _with_text(decontamination.cut_benchmark_passages(docs, benchmark), docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the kind of personal data in place of the data itself."""
    return _with_text(personal_data.mask_personal_data(docs, personal_data.train_tagger()), docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of each text, and whether they decode to it."""
    coded = bpe.encode_and_decode(docs, read_tokenizer())
    same = F.col("found.text") == F.coalesce(F.col("row.text"), F.lit(""))
    return coded.select("row.*", F.col("found.ids").alias("token_ids"), same.alias("round_trip"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", cut_benchmarks),
    ("personal data", mask_personal_data),
    ("byte-pair encoding", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each reads what the one before it wrote."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, tables_dir)
        if number < len(STAGES) - 1:
            docs = materialize(docs, "stage")
    return docs
