"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory, which also
contains the ``labels`` used to train the two classifiers. Every stage except the last preserves its
input columns, including any extra ones, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.classifiers import score_column
from tallyloom.llm.frames import limit_arrow_batch_size, unwrap_rows
from tallyloom.llm.jaccard import drop_near_duplicates
from tallyloom.llm.packing import place_pieces
from tallyloom.llm.queries import (
    DECISION_THRESHOLD,
    quality_model,
    read_table,
    toxicity_model,
    training_pieces,
)
from tallyloom.llm.storage import materialize
from tallyloom.llm.substrings import remove_duplicate_substrings
from tallyloom.session import build_session
from tallyloom.sources.scratch import temporary_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with toxicity at or above the threshold. Only the text is scored, with null treated as empty."""
    model = toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return limit_arrow_batch_size(docs).filter(score_column(model) < DECISION_THRESHOLD)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with quality at or above the threshold. Only the text is scored, with null treated as empty."""
    model = quality_model(docs, read_table(spark, sf_dir, "labels"))
    return limit_arrow_batch_size(docs).filter(
        score_column(model) >= DECISION_THRESHOLD
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, using 80% Jaccard similarity on five-word shingles.

    Documents with no words are always kept, null IDs sort last, and one copy of a duplicated row is kept.
    """
    return drop_near_duplicates(docs, words=5, percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 13 or more words that also occur under a lower ID, and drop documents emptied as a result.

    ``n_chars`` is recomputed when the text changes. Null texts, rows with a null ID and spans repeated
    only within one ID are left unchanged.
    """
    deduped_df = remove_duplicate_substrings(
        docs.select(
            "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
        )
    )
    remaining_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    column_updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        column_updates["n_chars"] = F.when(
            F.col("n_removed") == 0, F.col("row.n_chars")
        ).otherwise(F.length("text"))
    return unwrap_rows(remaining_df, **column_updates)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document, treating null text as empty, and pack the chunks into 2048-token sequences."""
    return place_pieces(training_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with temporary_folder(spark) as temp_dir:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), temp_dir)
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "corpus", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
