"""Jobs over the text tables of a data folder: each applies one operator to a whole table.

Tokenizer files come from the folder that the environment variable
``TOKENIZER_DIR`` names, unless another folder is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm import quality
from logsift.llm.languages import identify_languages, learn_languages
from logsift.llm.licenses import scan_licenses
from logsift.llm.middles import fill_in_middle, original_text
from logsift.llm.mixing import SourceMix
from logsift.llm.packing import pack_documents
from logsift.llm.pseudo_likelihood import learn_pieces, score_tokens, tokenize
from logsift.llm.repeats import remove_repeats
from logsift.llm.resampling import resample
from logsift.llm.similar_vectors import similar_vectors
from logsift.llm.simhash import simhash_groups
from logsift.llm.token_counts import count_tokens
from logsift.session import materialize
from logsift.sources.tables import read_table

#: Texts with more tokens are marked.
TOKEN_LIMIT = 4096


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in sequences of 1024 tokens: where each piece lies, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; ``held_out`` marks the others."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang") \
        .withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    return identify_languages(docs, learn_languages(docs.where("not held_out")), ["doc_id", "held_out"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    described = materialize(quality.describe(read_table(spark, data_dir, "documents"), ["doc_id", "lang", "source"]))
    judged = quality.QualityRules(described).judge(described)
    return judged.select("doc_id", *quality.COUNTS, "base_failed", "kept")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most three bits."""
    return simhash_groups(read_table(spark, data_dir, "documents"), shingle=3, distance=3)


def document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed the limit."""
    counted = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizers), ["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document gives to a mix of all sources that weighs them 5, 2 and 1 in turn."""
    return SourceMix(read_table(spark, data_dir, "documents"), weights=(5, 2, 1), most=3.0).report()


def license_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence texts and notices in all documents: how much of which template, and where."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings with a cosine of 0.95 or more, whatever their labels, and the groups that they form."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"), threshold=0.95)


def document_likelihood(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How well a model of the whole corpus predicts each piece of a document from both sides."""
    tokens = materialize(tokenize(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers), ["doc_id"]))
    return score_tokens(tokens, learn_pieces(tokens))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents with 20 words or more, drawn so that their words resemble the benchmark texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), percent=10, least_words=20)


def middles_filled_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut between lines for training to fill in the middle: digests of the output, and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, data_dir, "documents"), seed=7, rate=100, spm=50)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the bytes of 50-byte strings that an earlier one holds: how much was removed, and a digest of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return remove_repeats(read_table(spark, data_dir, "documents"), length=50).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
