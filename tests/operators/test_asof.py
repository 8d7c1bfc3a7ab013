import random
from collections import defaultdict

from tallyloom.operators.asof import asof_join
from tests.support.spark import collect_by_key, values

EVENTS_SCHEMA = "id int, owner string, time int"
VERSIONS_SCHEMA = "owner string, time int, revision int, price int"


def joined(spark, events, versions):
    input_dfs = spark.createDataFrame(events, EVENTS_SCHEMA), spark.createDataFrame(
        versions, VERSIONS_SCHEMA
    )
    return asof_join(*input_dfs, ["owner"], "time", "version", ties=["revision"])


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(7)

    def generate_owner_and_time():
        return rng.choice(
            ["hot", "hot", None, f"owner {rng.randrange(80)}"]
        ), rng.choice([None, *range(60)])

    events = [(event_id, *generate_owner_and_time()) for event_id in range(6000)]
    versions = [
        (*generate_owner_and_time(), revision, rng.choice([None, 1, 2]))
        for revision in range(600)
    ]
    history = defaultdict(list)
    for owner, time, *version in versions:
        if None not in (owner, time):
            history[owner].append((time, *version))

    def get_version_as_of(owner, time):
        candidates = [
            version
            for version in history[owner]
            if time is not None and version[0] <= time
        ]
        return max(candidates)[1:] if candidates else None

    expected = {
        event_id: get_version_as_of(owner, time) for event_id, owner, time in events
    }
    assert collect_by_key(joined(spark, events, versions), "id", "version") == expected


def test_version_start_time_is_inclusive(spark):
    result_df = joined(spark, [(1, "a", 4), (2, "a", 5)], [("a", 5, 0, 10)])
    assert collect_by_key(result_df, "id", "version.price") == {1: None, 2: 10}


def test_single_version_matches_events_across_many_buckets(spark):
    result_df = joined(
        spark, [(event_id, "a", 5) for event_id in range(20_000)], [("a", 1, 0, 10)]
    )
    assert values(result_df, "version.price") == [10] * 20_000


def test_preserves_duplicate_events(spark):
    assert (
        values(joined(spark, [(1, "a", 5)] * 3, [("a", 1, 0, 10)]), "version.price")
        == [10] * 3
    )


def test_handles_empty_input_on_either_side(spark):
    assert values(joined(spark, [(1, "a", 5)], [])) == [(1, "a", 5, None)]
    assert values(joined(spark, [], [("a", 1, 0, 10)])) == []
