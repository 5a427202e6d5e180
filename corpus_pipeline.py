"""Training corpus from raw documents: quality, shared lines, near-duplicates, source mix, tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitevec.llm import byte_bpe, line_dedup, mixing, quality, simhash
from sitevec.llm.frames import table
from sitevec.session import run_dir


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.accepted(docs, table(spark, base_dir, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove lines that many sources share; one occurrence of each stays, and so does every document."""
    return line_dedup.cleaned(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Draw the sources by their weights; a row is a piece of a document in a drawn block."""
    return mixing.mixed_texts(docs)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every piece of the mix."""
    tokens = byte_bpe.encoded(docs, byte_bpe.default_vocabulary())
    count = F.expr("cast(octet_length(ids) div 4 as long)")
    return tokens.select("doc_id", count.alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_shared_lines),
    ("simhash near-dedup", drop_near_duplicates),
    ("mix sources", mix_sources),
    ("encode tokens", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the stages to the stored documents; each stage is written to the shared folder and read again."""
    out = run_dir(spark, "corpus")
    docs = table(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
