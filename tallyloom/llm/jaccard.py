"""An exact Jaccard similarity join on word shingles, using prefix filtering under multiple global orderings.

Based on Rong et al., "Efficient and Scalable Processing of String Similarity Join" (2013): similar sets
share a prefix token under every global ordering, so the filters from several orderings can be intersected
before verification. Hash order needs no statistics and is applied first, to prune documents that cannot
match any other. The rest are indexed by ascending token frequency, and their candidates are filtered
under additional pseudo-random orderings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.frames import limit_arrow_batch_size, row_key, unwrap_rows, wrap_rows
from tallyloom.llm.set_links import find_connecting_links
from tallyloom.llm.shingles import SET_SCHEMA, SIGNATURE_SCHEMA, Shingling
from tallyloom.llm.storage import materialize
from tallyloom.operators.components import connected_components
from tallyloom.operators.joins import lookup_join
from tallyloom.sources.scratch import temporary_folder


def jaccard_components(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    random_orders: int = 2,
    tile_shingles: int = 2**18,
) -> DataFrame:
    """Group documents into the exact connected components of their Jaccard similarity graph.

    Each document is represented by its distinct shingles of ``words`` words, split on ASCII whitespace with
    A-Z lowercased; a shorter text is one shingle. Two documents are linked if the intersection of their sets
    is at least ``percent`` percent of the union. Shingles are compared by 64-bit hash.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum
    id), ``text_hash`` and ``is_first`` (whether it sorts first in its component by id and hash). Null or
    blank text matches nothing. Rows are grouped by text regardless of id, and null ids sort last, so a
    component with only null ids has a null ``component_id``. Each task compares two chunks of
    ``tile_shingles`` shingles at a time.
    """
    if words < 1 or not 0 < percent <= 100:
        raise ValueError("words must be at least 1, and percent from 1 to 100")
    shingling = Shingling(words, percent)
    texts_df = limit_arrow_batch_size(docs).select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    with temporary_folder(docs.sparkSession) as temp_dir:
        signatures_df = texts_df.mapInArrow(shingling.signatures, SIGNATURE_SCHEMA)
        signatures_df = materialize(
            signatures_df.withColumn("number", F.monotonically_increasing_id()),
            temp_dir,
        )
        candidates_df = _join_candidate_texts(
            materialize(_find_candidates(signatures_df), temp_dir), texts_df
        )
        sets_df = materialize(
            candidates_df.mapInArrow(
                lambda batches: shingling.sets(batches, random_orders), SET_SCHEMA
            ),
            temp_dir,
        )
        components_df = connected_components(
            find_connecting_links(sets_df, percent, tile_shingles, temp_dir)
        )
        digest_components_df = (
            sets_df.selectExpr("set_id AS node", "digest")
            .join(components_df, "node")
            .drop("node")
        )
        return materialize(_label_documents(signatures_df, digest_components_df))


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the first document of each component from ``jaccard_components``, preserving all columns.

    Documents without words are retained. Rows with the same id and text are deduplicated.
    """
    first_keys_df = (
        jaccard_components(docs, words, percent)
        .filter("is_first")
        .select(row_key("text_hash"))
    )
    return unwrap_rows(
        wrap_rows(docs).dropDuplicates(["key"]).join(first_keys_df, "key", "left_semi")
    )


def _find_candidates(signatures_df: DataFrame) -> DataFrame:
    """Return one document per distinct set whose prefix shares enough shingles with other prefixes to allow a match."""
    tokens_df = signatures_df.select("number", F.explode("prefix").alias("token"))
    token_counts_df = tokens_df.groupBy("token").agg(
        F.count("*").alias("holders"), F.min("number").alias("number")
    )
    unmatched_df = (
        token_counts_df.filter("holders = 1")
        .groupBy("number")
        .agg(F.count("*").alias("unmatched"))
    )
    candidates_df = signatures_df.join(unmatched_df, "number", "left").filter(
        F.zeroifnull("unmatched") <= F.col("may_lack")
    )
    deduplicated_df = candidates_df.groupBy("digest").agg(
        F.min(F.struct("number", row_key("text_hash"))).alias("first")
    )
    return deduplicated_df.selectExpr("first.number AS set_id", "digest", "first.key")


def _join_candidate_texts(candidates_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    keyed_df = texts_df.select(row_key("text_hash"), "text").dropDuplicates(["key"])
    return keyed_df.join(candidates_df, "key").drop("key")


def _label_documents(
    signatures_df: DataFrame, digest_components_df: DataFrame
) -> DataFrame:
    """Label each component with its first document's id. Identical non-empty sets are grouped even without a link."""
    df = lookup_join(
        signatures_df.select("doc_id", "text_hash", "digest", "size", "number"),
        digest_components_df,
        "digest",
    )
    component_key = F.coalesce("component", F.when(F.col("size") == 0, F.col("number")))
    df = df.withColumn(
        "group", F.coalesce(component_key.cast("string"), F.hex("digest"))
    )
    df = df.withColumn(
        "place", F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    )
    labelled_df = lookup_join(
        df, df.groupBy("group").agg(F.min("place").alias("first")), "group", "inner"
    )
    return labelled_df.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "text_hash",
        "place = first AS is_first",
    )
