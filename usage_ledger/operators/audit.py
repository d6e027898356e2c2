"""Audit reports on raw events: corrections, restatements and late-arriving data."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    inline,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from usage_ledger.functions.dates import usage_month
from usage_ledger.functions.money import (
    money_or_zero,
    share_of_total,
    total,
    sum_or_zero,
)
from usage_ledger.operators.versions import (
    compare_event_versions,
    version_spans,
    versions,
    group_versions_by_event,
)
from usage_ledger.schemas import ACCOUNT_DAY_KEY, EVENT, conform
from usage_ledger.workspace import materialize


def affected_days(events: DataFrame, delivery: DataFrame) -> DataFrame:
    """Return the usage dates that gain or lose events in a delivery, flagging those left empty."""
    is_changed = col("changed")
    is_new_side = col("sign") == 1
    signed_versions = array(
        struct(lit(-1).alias("sign"), col("old").alias("version")),
        struct(lit(1).alias("sign"), col("new").alias("version")),
    )
    return (
        compare_event_versions(events, delivery)
        .select(
            (~col("old").eqNullSafe(col("new"))).alias("changed"),
            inline(signed_versions),
        )
        .filter(is_new_side | (is_changed & col("version").isNotNull()))
        .groupBy(col("version.usage_date").alias("usage_date"))
        .agg(
            count_if(~is_new_side).alias("events_out"),
            count_if(is_new_side & is_changed).alias("events_in"),
            sum_or_zero(when(is_changed, col("sign") * col("version.cost_usd"))).alias(
                "cost_change_usd"
            ),
            (count_if(is_new_side) == 0).alias("emptied"),
        )
        .filter(col("events_out") + col("events_in") > 0)
    )


def version_history(events: DataFrame) -> DataFrame:
    """Return the numbered versions of each corrected event, with their cost changes and superseded dates.

    An event can have any number of versions, so no window spans all of them. Versions are range-partitioned
    evenly and windows run within each range. A summary per event and range supplies the row number offset
    and the adjacent versions across partition boundaries.
    """
    all_versions = versions(events)
    redelivered_ids = (
        all_versions.groupBy("event_id")
        .count()
        .filter(col("count") > 1)
        .select("event_id")
    )
    partitioned_versions = materialize(
        all_versions.join(
            materialize(redelivered_ids, "redelivered"), "event_id", "left_semi"
        )
        .distinct()
        .repartitionByRange("event_id", "version")
        .withColumn("range_no", spark_partition_id()),
        "versions",
    )

    cross_range_window = Window.partitionBy("event_id").orderBy("range_no")
    range_boundaries = (
        partitioned_versions.groupBy("event_id", "range_no")
        .agg(
            count("*").alias("size"),
            F.min("version").alias("first"),
            F.max("version").alias("last"),
        )
        .select(
            "event_id",
            "range_no",
            (F.sum("size").over(cross_range_window) - col("size")).alias(
                "versions_before"
            ),
            lag("last").over(cross_range_window).alias("before_range"),
            lead("first").over(cross_range_window).alias("after_range"),
        )
    )

    within_range_window = Window.partitionBy("event_id", "range_no").orderBy("version")
    return (
        partitioned_versions.join(range_boundaries, ["event_id", "range_no"])
        .select(
            "event_id",
            "version.*",
            (col("versions_before") + row_number().over(within_range_window))
            .cast("int")
            .alias("version_no"),
            coalesce(lag("version").over(within_range_window), "before_range").alias(
                "previous"
            ),
            coalesce(lead("version").over(within_range_window), "after_range").alias(
                "next"
            ),
        )
        .filter(col("previous").isNotNull() | col("next").isNotNull())
        .select(
            *EVENT.names,
            "version_no",
            col("next").isNull().alias("is_current"),
            col("next.ingestion_date").alias("superseded_on"),
            (money_or_zero("cost_usd") - money_or_zero("previous.cost_usd")).alias(
                "cost_change_usd"
            ),
        )
    )


def monthly_costs_known_on(events: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Return monthly cost per account as of each cutoff date. All cutoffs are computed in one pass."""
    ingestion_date = col("version.ingestion_date")
    snapshots = [
        struct(
            lit(cutoff).alias("cutoff_date"),
            F.max(when(ingestion_date <= lit(cutoff), col("version"))).alias("known"),
        )
        for cutoff in sorted(set(cutoffs))
    ]
    return (
        group_versions_by_event(
            conform(events, EVENT).filter(col("ingestion_date") <= lit(max(cutoffs)))
        )
        .agg(array(snapshots).alias("views"))
        .select(inline("views"))
        .select("cutoff_date", "known.*")
        .filter(col("usage_date").isNotNull())
        .groupBy("cutoff_date", "account_id", usage_month())
        .agg(count("*").alias("event_count"), total("cost_usd").alias("total_cost_usd"))
    )


def restatements(events: DataFrame) -> DataFrame:
    """Return each change to an account's daily total after its next-day publication.

    A version's cost is posted on its ingestion date and reversed on the date it is replaced. The total as of
    any date is the running sum of those postings, which avoids building daily snapshots.
    """
    cost = col("cost_usd")
    change = col("change_usd")
    postings = array(
        struct(col("ingestion_date").alias("restated_on"), cost.alias("amount")),
        struct(col("replaced_on").alias("restated_on"), (-cost).alias("amount")),
    )
    running_total = F.sum(change).over(
        Window.partitionBy(ACCOUNT_DAY_KEY).orderBy("restated_on")
    )
    return (
        version_spans(events.filter(col("ingestion_date").isNotNull()))
        .select(*ACCOUNT_DAY_KEY, inline(postings))
        .dropna()
        .groupBy(*ACCOUNT_DAY_KEY, "restated_on")
        .agg(total("amount").alias("change_usd"))
        .filter(change != 0)
        .withColumn("new_cost_usd", running_total)
        .filter(datediff("restated_on", "usage_date") >= 2)
        .select(
            *ACCOUNT_DAY_KEY,
            "restated_on",
            (col("new_cost_usd") - change).alias("old_cost_usd"),
            "new_cost_usd",
            change,
        )
    )


def arrival_lags(events: DataFrame) -> DataFrame:
    """Count the first and final versions of events by the number of days between usage and ingestion."""
    usage_date = col("latest.usage_date")
    lags = array(
        datediff("first_seen", usage_date),
        datediff("latest.ingestion_date", usage_date),
    )
    histogram = (
        group_versions_by_event(events)
        .agg(
            F.max("version").alias("latest"),
            F.min("version.ingestion_date").alias("first_seen"),
        )
        .select(posexplode(lags).alias("is_final", "lag_days"))
        .filter(col("lag_days").isNotNull())
        .groupBy("lag_days")
        .agg(
            count_if(col("is_final") == 0).alias("first_arrivals"),
            count_if(col("is_final") == 1).alias("final_versions"),
        )
    )
    # An unpartitioned window is safe here: there is one row per lag, regardless of event volume.
    cumulative_window = Window.orderBy("lag_days")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    final_count = F.sum("final_versions")
    return histogram.withColumn(
        "settled_share",
        final_count.over(cumulative_window) / final_count.over(full_window),
    )


def next_day_completeness(events: DataFrame) -> DataFrame:
    """Compare each usage date's event count and cost as of the next day with their final values."""
    cutoff = date_add("usage_date", 1)
    cost = col("cost_usd")
    is_final = col("replaced_on").isNull()
    is_current_at_cutoff = (col("ingestion_date") <= cutoff) & (
        is_final | (col("replaced_on") > cutoff)
    )
    flagged_versions = version_spans(events).select(
        "usage_date",
        cost,
        is_current_at_cutoff.alias("next_day"),
        is_final.alias("final"),
    )
    return (
        # Report a usage date even if all of its rows were superseded immediately.
        flagged_versions.unionByName(
            events.select("usage_date"), allowMissingColumns=True
        )
        .filter(col("usage_date").isNotNull())
        .groupBy("usage_date")
        .agg(
            count_if("next_day").alias("next_day_events"),
            sum_or_zero(when(col("next_day"), cost)).alias("next_day_cost_usd"),
            count_if("final").alias("final_events"),
            sum_or_zero(when(col("final"), cost)).alias("final_cost_usd"),
        )
        .withColumn(
            "known_share",
            share_of_total(col("next_day_cost_usd"), col("final_cost_usd")),
        )
    )
