"""Customer segmentation by recency, frequency and monetary value (RFM).

The model is a table with one row per segment, which analysts can query and Spark can apply as a plain
column expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.errors import WarehouseError
from tallyloom.functions.amounts import total_or_zero
from tallyloom.functions.columns import alias_columns
from tallyloom.functions.dates import days_before

SEGMENT_MODEL = "customer_segment_model"
PROFILE_COLUMNS = ("recency_days", "invoice_count", "revenue")

_VECTOR = pa.list_(pa.float64())
_MODEL_SCHEMA = pa.schema(
    {"segment": pa.int32(), "centre": _VECTOR, "mean": _VECTOR, "scale": _VECTOR}
)

# A standard deviation this small is floating-point noise on a constant feature.
_CONSTANT_FEATURE_TOLERANCE = 1e-9


def buying_profiles(
    invoices: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Compute ``PROFILE_COLUMNS`` for each of the ``customers`` with a purchase on or before ``as_of``."""
    sales = invoices.filter("NOT is_return").filter(F.col("posting_date") <= as_of)
    rfm_aggs = alias_columns(
        recency_days=days_before(as_of, F.max("posting_date")),
        invoice_count=F.count("*"),
        revenue=total_or_zero("net_total"),
    )
    profiles = (
        sales.groupBy("customer")
        .agg(*rfm_aggs)
        .join(customers, "customer", "left_semi")
    )
    return profiles.withColumnRenamed("customer", "customer_id")


def train_segment_model(
    profiles: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Fit k-means to the log-transformed, standardised profiles.

    Each row of the result has a segment's ``centre`` and the ``mean`` and ``scale`` that standardise a
    profile. Segments are numbered by ascending revenue, so their labels are comparable between fits.
    """
    features = _log_features()
    row_count, mean, stddevs = profiles.agg(
        F.count("*"),
        F.array(*map(F.avg, features)),
        F.array(*map(F.stddev_pop, features)),
    ).first()
    rows = []
    if row_count:
        scale = [
            1 / stddev if stddev > _CONSTANT_FEATURE_TOLERANCE else 0.0
            for stddev in stddevs
        ]
        features_df = profiles.select(
            array_to_vector(F.array(*_standardise_features(mean, scale))).alias(
                "features"
            )
        )
        model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005).fit(
            features_df
        )
        centres = sorted(
            (centre.tolist() for centre in model.clusterCenters()),
            key=lambda centre: centre[::-1],
        )
        rows = [
            {"segment": i, "centre": centre, "mean": mean, "scale": scale}
            for i, centre in enumerate(centres)
        ]
    return profiles.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _MODEL_SCHEMA)
    ).coalesce(1)


def assign_segments(profiles: DataFrame, model: DataFrame) -> DataFrame:
    """Assign each profile the ``segment`` with the nearest centre. Profiles need not be from the training set."""
    segments = model.collect()
    if not segments:
        if not profiles.isEmpty():
            raise WarehouseError("the segment model was learned from no customers")
        return profiles.withColumn("segment", F.lit(None).cast("int"))
    features = _standardise_features(segments[0].mean, segments[0].scale)

    def build_distance_struct(segment: int, centre: Sequence[float]) -> Column:
        squared_distance = sum(
            (value - coordinate) ** 2
            for value, coordinate in zip(features, centre, strict=True)
        )
        return F.struct(
            *alias_columns(distance=squared_distance, segment=F.lit(segment))
        )

    nearest = F.array_min(
        F.array(*(build_distance_struct(row.segment, row.centre) for row in segments))
    )
    return profiles.withColumn("segment", nearest["segment"])


def _log_features() -> list[Column]:
    """Log-transform the features so that a few very large customers do not form their own clusters."""
    return [F.expr(f"log1p(double(greatest({name}, 0)))") for name in PROFILE_COLUMNS]


def _standardise_features(
    means: Sequence[float], scales: Sequence[float]
) -> list[Column]:
    return [
        (feature - mean) * scale
        for feature, mean, scale in zip(_log_features(), means, scales, strict=True)
    ]
