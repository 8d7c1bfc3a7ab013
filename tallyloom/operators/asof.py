"""As-of (point-in-time) join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import union_all
from tallyloom.operators.split_window import BucketedWindow
from tallyloom.sources.scratch import materialize


def asof_join(
    events: DataFrame,
    versions: DataFrame,
    on: Sequence[str],
    time_col: str,
    output_col: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Join each event to the version of its key that was effective at its ``time_col``.

    The match is the latest version at or before the event, with ties going to the highest ``ties``
    values. Its other columns are added as the struct ``output_col``, which is null if there is no match.
    Null keys and times never match. Identical events, and tied versions, are not split across tasks.

    Events and versions are unioned into one timeline and the latest version is forward-filled, which
    avoids joining each event to every version of its key.
    """
    join_cols = [*on, time_col]
    payload = F.struct(
        *(column for column in versions.columns if column not in join_cols)
    )
    valid_versions = versions.dropna(subset=join_cols).select(
        *join_cols, payload.alias(output_col)
    )
    # Materialize to avoid recomputation: the window counts, samples and aggregates its input before scanning it.
    timeline = materialize(
        union_all([events.select("*", F.xxhash64("*").alias("_event")), valid_versions])
    )
    # _event is null for versions, so they sort before events with the same timestamp.
    window = BucketedWindow(
        timeline,
        on,
        [time_col, "_event", *(f"{output_col}.{column}" for column in ties)],
    )
    matched = window.preceding(
        timeline, nearest={"_in_force": F.col(output_col)}
    ).filter("_event IS NOT NULL")
    return matched.select(*events.columns, F.col("_in_force").alias(output_col))
