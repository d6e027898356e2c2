"""Deduplication of billing events to their latest version.

An event may be delivered many times. Its latest version is the maximum by ``schemas.EVENT_VERSION``: the most recent
ingestion takes precedence and the remaining columns break ties, so the result never depends on row order.

Deduplication uses ``max`` over a struct, which Spark runs as a sort-based aggregation. Rows are repartitioned first,
so each task sorts one shuffle partition instead of its entire decompressed input split. Only hot keys, such as events
duplicated by a retry storm, are pre-aggregated before the shuffle, since they would otherwise skew a single task.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    first,
    lag,
    last,
    lead,
    lit,
    pmod,
    rank,
    row_number,
    struct,
    when,
    xxhash64,
)

from usage_ledger.functions.money import round_to_cents
from usage_ledger.partitioning import (
    repartition_by_hash,
    repartition_by_range,
    repartition_if_needed,
)
from usage_ledger.schemas import EVENT, EVENT_VERSION, conform

_HOT_KEY_MIN_ROWS = 10_000
_SAMPLE_FRACTION = 0.001
_MAX_HOT_KEYS = 1000
_ID_GROUPS = 2**40
_NUM_ID_BLOCKS = 4096


def version() -> Column:
    """Return the row's version as a struct with fields in order of precedence. Nulls compare lowest."""
    return struct(EVENT_VERSION.names)


def with_rounded_costs(events: DataFrame) -> DataFrame:
    return events.withColumn("cost_usd", round_to_cents(col("cost_usd")))


def keyless_events(events: DataFrame) -> DataFrame:
    """Return rows with a null ``event_id``. They cannot be deduplicated, so they are handled separately."""
    return events.filter(col("event_id").isNull())


def _clean_events(events: DataFrame) -> DataFrame:
    return with_rounded_costs(
        conform(events, EVENT).filter(col("event_id").isNotNull())
    )


def versions(events: DataFrame) -> DataFrame:
    """Return the ``event_id`` and ``version`` of each row with a non-null id, with the cost rounded to cents."""
    return _clean_events(events).select("event_id", version().alias("version"))


def _get_candidate_versions(events: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with a non-null id, with hot keys pre-aggregated, and their estimated count.

    Each hot key is reduced to its latest version per ingestion date. A quick sampling job estimates the count and
    detects the hot keys. The estimates only affect partitioning, never the final result.
    """
    cleaned = _clean_events(events)
    id_hash = xxhash64("event_id")
    sampled = (
        cleaned.select("event_id")
        .sample(_SAMPLE_FRACTION, seed=0)
        .select(id_hash.alias("id_hash"))
    )
    counts = (
        sampled.rollup("id_hash")
        .count()
        .filter(col("count") >= _HOT_KEY_MIN_ROWS * _SAMPLE_FRACTION)
    )
    hot_key_counts = dict(counts.orderBy(desc("count")).take(_MAX_HOT_KEYS + 1))
    # The row with a null hash is the rollup's grand total.
    sample_size = hot_key_counts.pop(None, 0)
    row_count = round((sample_size - sum(hot_key_counts.values())) / _SAMPLE_FRACTION)
    if not hot_key_counts:
        return cleaned, row_count
    is_hot_key = id_hash.isin(list(hot_key_counts))
    # Drop exact duplicates first, since that does not require a sort.
    hot_key_groups = (
        cleaned.filter(is_hot_key).distinct().groupBy("event_id", "ingestion_date")
    )
    preaggregated = hot_key_groups.agg(F.max(version()).alias("version")).select(
        "event_id", "version.*"
    )
    return cleaned.filter(~is_hot_key).unionByName(preaggregated), row_count


def group_versions_by_event(events: DataFrame, *extra_keys: str) -> GroupedData:
    """Group ``version`` by event and ``extra_keys``. Versions superseded on their ingestion date may be omitted."""
    keys = ["event_id", *extra_keys]
    candidates, row_count = _get_candidate_versions(events)
    return (
        repartition_by_hash(candidates, row_count, *keys)
        .select(*keys, version().alias("version"))
        .groupBy(keys)
    )


def latest_versions(events: DataFrame) -> DataFrame:
    """Return the latest version of each ``event_id``."""
    latest = group_versions_by_event(events).agg(F.max("version").alias("version"))
    return latest.select("event_id", "version.*").select(EVENT.names)


def _id_block() -> Column:
    return pmod("id_hash", lit(_NUM_ID_BLOCKS)).cast("int")


def build_id_index_entries(events: DataFrame) -> DataFrame:
    """Return the ``id_block`` (hash bucket), ``id_hash`` and ``usage_date`` of each row with a non-null id."""
    hashed = events.dropna(subset="event_id").select(
        xxhash64("event_id").alias("id_hash"), "usage_date"
    )
    return hashed.select(_id_block().alias("id_block"), "id_hash", "usage_date")


def build_distinct_id_index_entries(events: DataFrame, row_count: int) -> DataFrame:
    """Return the distinct rows of ``build_id_index_entries``, partitioned by block.

    ``moves`` flags hashes that appear on more than one usage date, with null counted as a date.
    """
    hash_window = Window.partitionBy("id_hash", "id_block").orderBy("usage_date")
    unbounded_window = hash_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_single_date = (
        first("usage_date")
        .over(unbounded_window)
        .eqNullSafe(last("usage_date").over(unbounded_window))
    )
    # Drop id_block and recompute it after the shuffle to reduce shuffle size.
    partitioned = repartition_by_hash(
        build_id_index_entries(events).drop("id_block"), row_count, _id_block()
    ).withColumn("id_block", _id_block())
    ranked = partitioned.withColumns(
        {
            "moves": ~has_single_date,
            "row_no": row_number().over(hash_window),
            "rank": rank().over(hash_window),
        }
    )
    return ranked.filter("row_no = rank").select(
        "id_block", "id_hash", "usage_date", "moves"
    )


def latest_versions_by_day(
    events: DataFrame, store: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Return the rows of ``latest_versions``, partitioned so they can be written by day without another shuffle.

    Full rows are shuffled once, range-partitioned by usage date, and deduplicated within each date. That is enough
    for events whose versions share a date. Events that span dates are flagged by a lightweight shuffle of id hashes
    and deduplicated again across dates. Hash collisions may send extra ids through that second pass, but never merge
    distinct events. The optional ``store`` callback persists the output of ``build_distinct_id_index_entries`` and
    returns the stored entries.
    """
    candidates, row_count = _get_candidate_versions(events)
    index_entries = build_distinct_id_index_entries(candidates, row_count)
    multi_day_entries = (
        index_entries if store is None else store(index_entries)
    ).filter("moves")
    marker_rows = multi_day_entries.select(
        pmod("id_hash", lit(_ID_GROUPS)).alias("id_group"), "usage_date"
    )
    hash_bucket = pmod(xxhash64("event_id"), lit(_ID_GROUPS))
    # Event hashes are recomputed instead of shuffled. Marker rows have a null id, so they sort first in their group.
    id_group = coalesce("id_group", hash_bucket)
    group_window = Window.partitionBy(id_group, "usage_date").orderBy(
        "event_id", *map(desc, EVENT_VERSION.names)
    )
    daily_latest = (
        repartition_by_range(
            candidates.unionByName(marker_rows, allowMissingColumns=True),
            row_count,
            "usage_date",
            id_group,
        )
        .select(
            *EVENT.names,
            first("event_id")
            .over(group_window.rowsBetween(Window.unboundedPreceding, 0))
            .isNull()
            .alias("moved"),
            lag("event_id").over(group_window).alias("previous_id"),
        )
        .filter("event_id IS DISTINCT FROM previous_id")
    )
    multi_day_latest = (
        repartition_if_needed(daily_latest.filter("moved"), row_count, "event_id")
        .groupBy("event_id")
        .agg(F.max(version()).alias("version"))
    )
    rebalanced = multi_day_latest.select("event_id", "version.*").hint(
        "rebalance", "usage_date"
    )
    return daily_latest.filter("NOT moved").select(EVENT.names).unionByName(rebalanced)


def _aggregate_old_and_new_versions(
    existing: DataFrame, incoming: DataFrame, row_count: int
) -> DataFrame:
    combined = existing.withColumn("is_earlier", lit(True)).unionByName(
        incoming, allowMissingColumns=True
    )
    return (
        repartition_by_hash(combined, row_count, "event_id")
        .groupBy("event_id")
        .agg(
            F.max(when(col("is_earlier"), version())).alias("old"),
            F.max(version()).alias("new"),
        )
    )


def compare_event_versions(events: DataFrame, delivery: DataFrame) -> DataFrame:
    """Return each event's latest version before (``old``) and after (``new``) a delivery, in one shuffle."""
    existing, existing_count = _get_candidate_versions(events)
    incoming, incoming_count = _get_candidate_versions(delivery)
    return _aggregate_old_and_new_versions(
        existing, incoming, existing_count + incoming_count
    )


def find_superseding_versions(existing: DataFrame, delivery: DataFrame) -> DataFrame:
    """Return the ``old`` and ``new`` version of each event that a delivery inserts or updates.

    Existing events are first semi-joined to the incoming ids, which avoids shuffling the full table when the ids
    are few enough for Spark to broadcast.
    """
    matched = existing.join(
        delivery.select("event_id").distinct(), "event_id", "left_semi"
    )
    incoming, incoming_count = _get_candidate_versions(delivery)
    return _aggregate_old_and_new_versions(
        _clean_events(matched), incoming, 2 * incoming_count
    ).filter("old IS DISTINCT FROM new")


def version_spans(events: DataFrame) -> DataFrame:
    """Return each event's latest version per ingestion date, with the date it was superseded as ``replaced_on``.

    ``replaced_on`` is null for the current version. Aggregating by event and ingestion date first
    limits each window partition to one row per calendar day.
    """
    event_window = Window.partitionBy("event_id").orderBy("arrived_on")
    return (
        group_versions_by_event(events, "ingestion_date")
        .agg(F.max("version").alias("version"))
        .withColumnRenamed("ingestion_date", "arrived_on")
        .select(
            "event_id",
            "version.*",
            lead("arrived_on").over(event_window).alias("replaced_on"),
        )
    )
