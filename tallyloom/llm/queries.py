"""Queries that apply each operator to a full table in a corpus directory and return easily audited results.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id,
url, html) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.bpe import decode, encode
from tallyloom.llm.classifiers import Classifier, clean_labels, with_score
from tallyloom.llm.extraction import extract_main_text
from tallyloom.llm.jaccard import jaccard_components
from tallyloom.llm.packing import split_into_pieces, place_pieces
from tallyloom.llm.quality import QualityModel, train_quality
from tallyloom.llm.search import BitSlicedIndex, quantise
from tallyloom.llm.sharding import shard_evenly
from tallyloom.llm.substrings import remove_duplicate_substrings
from tallyloom.llm.tokens import tokenizer_file
from tallyloom.llm.toxicity import ToxicityModel, train_toxicity
from tallyloom.llm.word_bpe import encode_lower_cased

DECISION_THRESHOLD = 0.7


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{path}/{name}.parquet")


def page_main_texts(spark: SparkSession, path: str) -> DataFrame:
    """Return each page's main text, with boilerplate removed, and its length in code points."""
    extracted = extract_main_text(read_table(spark, path, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def nearest_embeddings(
    spark: SparkSession, path: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Find the top ``k`` other vectors by quantised inner product for each id that is a multiple of ``every``."""
    vectors = read_table(spark, path, "embeddings").select(
        "vec_id", quantise("embedding").alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % every == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return BitSlicedIndex.build(vectors).search(queries, k)


def toxicity_scores(spark: SparkSession, path: str) -> DataFrame:
    """Predict the probability that each document is toxic. A third of the documents are held out for evaluation."""
    docs = read_table(spark, path, "documents")
    return _predict_labels(
        docs,
        toxicity_model(docs, read_table(spark, path, "labels")),
        _is_toxicity_holdout(),
    )


def repeated_passages(spark: SparkSession, path: str, window: int = 13) -> DataFrame:
    """Count the words removed as duplicates of earlier documents, and hash the remaining whitespace-normalised text."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, path, "documents").select("doc_id", "text"), window
    )
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s(?:\s+|(?<! ))", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, path: str) -> DataFrame:
    """Return each document piece's placement in 2048-token sequences, with a checksum of its token ids."""
    return place_pieces(
        training_pieces(read_table(spark, path, "documents")).drop("ids")
    )


def quality_scores(spark: SparkSession, path: str) -> DataFrame:
    """Predict the probability that each document is high quality. A quarter of them are held out for evaluation."""
    docs = read_table(spark, path, "documents")
    return _predict_labels(
        docs,
        quality_model(docs, read_table(spark, path, "labels")),
        _is_quality_holdout(),
    )


def token_digests(
    spark: SparkSession, path: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its comma-separated decimal ids and decoded text."""
    tokenizer_path = tokenizer_path or tokenizer_file("byte_bpe_50k.json")
    encoded = encode(read_table(spark, path, "documents"), tokenizer_path)
    ids_csv = F.array_join(F.col("ids").cast("array<string>"), ",")
    decoded = decode(
        encoded.withColumn("ids_sha256", F.sha2(ids_csv, 256)), tokenizer_path
    )
    return decoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def document_shards(spark: SparkSession, path: str, shard_count: int = 16) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, co-locating identical texts.

    A document's size is its UTF-8 byte length plus one, and null text is treated as empty. ``law`` names the
    metric being balanced. ``grown_shard`` is always null, since adding a shard requires a full repack.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, path, "documents").select(
        "doc_id",
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.md5(text)).alias("digest"),
    )
    sharded = shard_evenly(docs, "digest", "size", shard_count)
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "cast(NULL AS int) AS grown_shard",
    )


def near_duplicate_groups(
    spark: SparkSession, path: str, words: int = 3, percent: int = 90
) -> DataFrame:
    """Return each document's shingle count and the smallest id in its connected component of near duplicates."""
    components = jaccard_components(
        read_table(spark, path, "documents"), words, percent
    )
    return components.select("doc_id", "n_shingles", "component_id")


def training_pieces(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenise documents and split them into pieces, each with the CRC-32 of its token ids."""
    pieces = split_into_pieces(
        encode_lower_cased(docs, tokenizer_path or tokenizer_file("word_bpe_49k.json"))
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on the training split. Negative labels are used only to estimate the class prior."""
    is_training = ~_is_toxicity_holdout()
    training_labels = clean_labels(
        labels.filter(is_training).selectExpr("doc_id", "toxic AS label")
    )
    prior = training_labels.agg(
        (F.count_if(F.col("label") == 1) + 0.5) / (F.count("*") + 1)
    ).first()[0]
    return train_toxicity(
        docs.filter(is_training), training_labels.filter("label = 1"), prior
    )


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a quality model on the labelled documents in the training split."""
    return train_quality(
        docs,
        labels.filter(~_is_quality_holdout()).selectExpr("doc_id", "quality AS label"),
    )


def _is_toxicity_holdout() -> Column:
    return _assign_fold(3).eqNullSafe(1)


def _is_quality_holdout() -> Column:
    return _assign_fold(4).eqNullSafe(2)


def _assign_fold(fold_count: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % fold_count


def _predict_labels(
    docs: DataFrame, model: Classifier, is_holdout: Column
) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return with_score(docs, model).select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )
