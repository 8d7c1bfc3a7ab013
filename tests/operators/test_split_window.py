import random

import pytest
from pyspark.sql import functions as F

from tallyloom.operators.split_window import BucketedWindow
from tests.support.spark import collect_by_key

SCHEMA = "id int, owner string, day int, amount bigint, rare bigint"


@pytest.fixture(scope="module")
def events():
    """Return two large groups (one with a null key) and many small ones. ``rare`` is null in many consecutive buckets."""
    rng = random.Random(5)
    return [
        (
            event_id,
            rng.choice(["hot", None, f"owner {rng.randrange(500)}"]),
            rng.choice([None, *range(30)]),
            rng.choice([None, -3, 1, 7]),
            event_id if rng.random() < 0.001 else None,
        )
        for event_id in range(12_000)
    ]


def compute_expected_window_values(events, backwards):
    expected, state = {}, {}
    sorted_events = sorted(
        events,
        key=lambda event: (event[2] is not None, event[2], event[0]),
        reverse=backwards,
    )
    for event_id, owner, _, amount, sparse_value in sorted_events:
        running_total, last_non_null = expected[event_id] = state.get(owner, (0, None))
        state[owner] = (
            running_total + (amount or 0),
            last_non_null if sparse_value is None else sparse_value,
        )
    return expected


@pytest.mark.parametrize(
    "direction", [BucketedWindow.preceding, BucketedWindow.following]
)
def test_bucketed_window_matches_full_group_scan(spark, events, direction):
    df = spark.createDataFrame(events, SCHEMA)
    window = BucketedWindow(df, ["owner"], ["day", "id"])
    result_df = direction(
        window, df, sums={"so_far": F.col("amount")}, nearest={"nearest": F.col("rare")}
    )
    assert result_df.columns == [*df.columns, "so_far", "nearest"]
    assert collect_by_key(
        result_df, "id", "so_far", "nearest"
    ) == compute_expected_window_values(
        events, backwards=direction is BucketedWindow.following
    )


def test_handles_bucket_boundaries_from_empty_table(spark, events):
    df = spark.createDataFrame(events, SCHEMA)
    window = BucketedWindow(df.limit(0), ["owner"], ["day", "id"])
    result_df = window.preceding(
        df, sums={"so_far": F.col("amount")}, nearest={"nearest": F.col("rare")}
    )
    assert collect_by_key(
        result_df, "id", "so_far", "nearest"
    ) == compute_expected_window_values(events, backwards=False)
