"""A training-corpus pipeline: each stage reads all documents that the stage before it kept.

``run`` applies the stages to the ``documents`` table.  A stage's result is
written as Parquet to the cluster's shared checkpoint folder and read again,
so a lost executor costs at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscope.llm import bpe_codec, decontaminate, jaccard_join, language_id, secrets
from geoscope.llm.tables import broadcast_if_small, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def with_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language can't be told, such as empty texts, texts without letters and texts in languages without a model."""
    numbered = docs.select(*COLUMNS).withColumn("text_key", F.xxhash64("text"))
    evidence = language_id.document_evidence(numbered).withColumn("text_key", F.xxhash64("text"))
    found = language_id.identify_languages(evidence, language_id.fit_trigrams(docs))
    rejected = broadcast_if_small(stored(found.filter("language is null").select("doc_id", "text_key").distinct(), "rejected"), 32)
    same = numbered["doc_id"].eqNullSafe(rejected["doc_id"]) & (numbered["text_key"] == rejected["text_key"])
    return numbered.join(rejected, same, "left_anti").select(*COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates; documents without words all stay."""
    return jaccard_join.keep_one_of_each(docs.select(*COLUMNS))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the ``benchmark`` table."""
    return decontaminate.clean_documents(docs.select(*COLUMNS), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces every secret inside the texts by a mark and counts their characters anew."""
    return secrets.redact_documents(docs.select(*COLUMNS)).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes the texts for training: packed token ids and their number in place of the text."""
    return bpe_codec.encode_texts(docs.select(*COLUMNS), bpe_codec.ranks_file())


STAGES = [
    ("language", with_known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark passages", without_benchmark),
    ("secrets", without_secrets),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``documents`` table after all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
