"""From raw documents to training tokens.

``STAGES`` are applied in order.  Each takes the session, the documents its
predecessor kept and the folder of the corpus tables, and returns a DataFrame
that is stored before the next one reads it.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicdata import runtime
from civicdata.llm import jobs, line_frequency, mixing, pieces, simhash, toxicity
from civicdata.llm.words import unused_name


def reject_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose expected severity marks them as toxic."""
    model = toxicity.train(spark, docs, runtime.load(spark, root, "labels"))
    severity = unused_name(docs, "severity")
    return toxicity.score_severity(docs, model, into=severity).filter(
        F.col(severity) < jobs.MIN_SEVERITY).select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines that much of a source repeats, and count the characters anew."""
    return line_frequency.drop_frequent_lines(spark, docs).withColumn(
        "n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_per_group(spark, docs, shingle_words=4, radius=4)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return mixing.mix_documents(spark, docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Turn texts into SentencePiece ids."""
    encoded = pieces.encode_pieces(docs, jobs.tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", "source", F.size("piece_ids").cast("long").alias("n_tokens"), "piece_ids")


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the folder's documents; every stage's result is stored."""
    docs = runtime.load(spark, root, "documents")
    for name, stage in STAGES:
        docs = runtime.cut_lineage(stage(spark, docs, root), spark, f"pipeline/{name.replace(' ', '-')}")
    return docs
