"""Ready-made jobs over the tables of a corpus folder (``documents``, ``labels``, ``embeddings``, ``pages``).

Each takes the session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicdata import runtime
from civicdata.llm import centroids, embeddings, licenses, line_frequency, manifest, mixing, packing, pieces, quality
from civicdata.llm import simhash, token_files, toxicity, warc
from civicdata.llm.words import LOWER, UPPER

# Texts of this expected severity and above are toxic.
MIN_SEVERITY = 0.8


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(spark, runtime.load(spark, root, "documents"), shingle_words=4, radius=4)


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links, group and representative of every embedding at cosine 0.95."""
    return embeddings.embedding_groups(spark, runtime.load(spark, root, "embeddings"), threshold=0.95)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of every document, and whether that makes it toxic."""
    docs = runtime.load(spark, root, "documents")
    model = toxicity.train(spark, docs, runtime.load(spark, root, "labels"))
    return toxicity.score_severity(docs, model).select(
        "doc_id", "severity", (F.col("severity") >= MIN_SEVERITY).alias("toxic"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.quality_rules(spark, runtime.load(spark, root, "documents"))


def piece_digests(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document to SentencePiece ids, decode them, and state count and digests of both."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizers)
    docs = pieces.encode_pieces(runtime.load(spark, root, "documents").select("doc_id", "text"), model)
    docs = pieces.decode_pieces(docs.drop("text"), model)
    return docs.select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC archives and return what reading the archives back tells of it."""
    path = runtime.new_dir(spark, "warc/archives")
    warc.write_archives(spark, runtime.load(spark, root, "pages"), path)
    return warc.read_archives(spark, path).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that much of its source repeats."""
    return line_frequency.drop_frequent_lines(
        spark, runtime.load(spark, root, "documents"), dropped_col="dropped_lines").select(
        "doc_id", "source", "text", "dropped_lines")


def token_store_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write every document to a compressed token store and return places, counts and checksums read from it."""
    path = runtime.new_dir(spark, "tokens/store")
    token_files.write_tokens(runtime.load(spark, root, "documents"), path,
                             tokenizer_file("byte_bpe_50k.json", tokenizers), end_id=2)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix takes that weighs the sources 3, 1, 2 and repeats none over twice."""
    return mixing.mix_sizes(spark, runtime.load(spark, root, "documents"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences named in every document."""
    return licenses.scan_licenses(spark, runtime.load(spark, root, "documents"))


def training_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Place of every document in training sequences of 4,096 tokens, with a checksum of its ids."""
    packed = packing.pack_documents(spark, runtime.load(spark, root, "documents"),
                                    tokenizer_file("word_bpe_49k.json", tokenizers), end_id=1, capacity=4096)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id",
                         "offset")


def proven_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document in a Merkle tree, and whether a copy with a third of its texts altered still fits.

    The altered copy has lower-case texts wherever 3 divides the id's checksum.
    """
    docs = runtime.load(spark, root, "documents")
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    digest = lambda text: manifest.row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    leaves = docs.select("doc_id", "lang", digest(F.col("text")).alias("leaf"),
                         F.when(altered, digest(F.translate("text", UPPER, LOWER))).alias("altered"))
    proven = manifest.merkle_manifest(spark, leaves, "doc_id", "lang")
    folded = manifest.fold(F.coalesce("altered", "leaf"), F.col("proof"))
    return proven.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding among 40, with its squared distance, the inertia and a digest of the centroid."""
    rows, found = centroids.cluster_vectors(spark, runtime.load(spark, root, "embeddings"))
    digests = [(c, hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
               for c, centroid in enumerate(found.tolist())]
    spread = rows.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum"))
    spread = spread.select("cluster", F.col("sum").try_cast("long").alias("cluster_inertia"),
                           F.sum("sum").over(Window.partitionBy()).try_cast("long").alias("inertia"))
    return rows.join(spread, "cluster").join(
        spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
