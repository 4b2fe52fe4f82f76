"""From raw documents to packed training sequences, one table after another.

Each stage takes the documents that the stage before it kept, all columns
included, and its result is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsift.llm.languages import drop_unknown_languages, learn_languages
from logsift.llm.mixing import SourceMix
from logsift.llm.packing import pack_documents
from logsift.llm.quality import drop_low_quality
from logsift.llm.queries import tokenizer_file
from logsift.llm.simhash import drop_similar
from logsift.session import fresh_folder
from logsift.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a language; a missing label is filled in."""
    return drop_unknown_languages(docs, learn_languages(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return drop_low_quality(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints over three words differ in up to three bits."""
    return drop_similar(docs, shingle=3, distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return SourceMix(docs, weights=(5, 2, 1), most=3.0).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of 1024, similar documents beside each other."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language ID", keep_known_languages),
    ("quality rules", keep_good_quality),
    ("SimHash near-dedup", keep_one_of_similar),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; results lie in the session's checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_folder(spark, name.lower().replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
