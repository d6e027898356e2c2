"""Formatting, parsing and monitoring metrics for the JSON Lines request log of the explanation jobs."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    isnull,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    translate,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from usage_ledger.functions.json_fields import parse_json_objects, encode_json
from usage_ledger.operators.quantiles import estimate_quantiles_by_group
from usage_ledger.schemas import (
    FAILURE_DATA,
    RANKING_DATA,
    REQUEST_DATA,
    STRING,
    TIMESTAMP_NTZ,
    record,
)
from usage_ledger.workspace import materialize

RETRIEVAL = "retrieval"
GENERATION = "generation"
ERROR = "error"
# Maximum number of lines from one file in a window partition.
BLOCK_LINES = 10_000


def format_log_line(
    logged_at: datetime | Column, event_type: str, *data_cols: Column | str
) -> Column:
    """Build a JSON log line with ``data_cols`` as its ``data`` object. A timestamp column must be naive UTC."""
    if isinstance(logged_at, datetime):
        logged_at = lit(
            logged_at.astimezone(UTC)
            .replace(tzinfo=None)
            .isoformat(timespec="microseconds")
        )
    timestamp = translate(logged_at.cast("string"), " ", "T").alias("timestamp")
    return encode_json(
        struct(
            timestamp,
            lit(event_type).alias("event_type"),
            struct(*data_cols).alias("data"),
        )
    )


def parse_log(lines: DataFrame, data_schema: StructType = REQUEST_DATA) -> DataFrame:
    """Parse each ``line``, adding ``is_valid`` and the timestamp, event type and ``data`` fields (null if invalid)."""
    is_valid = col("timestamp").isNotNull() & col("event_type").isNotNull()
    field_paths = {
        "logged_at": "timestamp",
        "event_type": "event_type",
        **{name: f"data.{name}" for name in data_schema.names},
    }
    return parse_json_objects(
        lines,
        "line",
        record(timestamp=TIMESTAMP_NTZ, event_type=STRING, data=data_schema),
    ).select(
        *lines.columns,
        is_valid.alias("is_valid"),
        *[when(is_valid, col(path)).alias(name) for name, path in field_paths.items()],
    )


def _deduplicate_log_records(
    lines: DataFrame, data_schema: StructType = REQUEST_DATA
) -> DataFrame:
    """Deduplicate lines within each file, keeping the first occurrence, and return the valid parsed records."""
    unique_lines = lines.groupBy("file_name", "line").agg(
        F.min("line_no").alias("line_no")
    )
    return parse_log(unique_lines, data_schema).filter("is_valid")


def _log_date() -> Column:
    return col("logged_at").cast("date").alias("log_date")


def compute_daily_request_metrics(lines: DataFrame) -> DataFrame:
    """Compute daily request counts, latency and similarity.

    Scores outside [-1, 1] are not cosine similarities and are counted separately.
    """
    is_retrieval = col("event_type") == RETRIEVAL
    is_generation = col("event_type") == GENERATION
    latency = when(is_generation, col("latency_seconds"))
    score = when(is_retrieval, col("similarity_score"))
    return (
        _deduplicate_log_records(lines)
        .groupBy(_log_date())
        .agg(
            count_if(is_retrieval).alias("retrievals"),
            count_if(is_generation).alias("generations"),
            count_if(~is_retrieval & ~is_generation).alias("other_events"),
            avg(latency).alias("mean_latency_seconds"),
            F.max(latency).alias("max_latency_seconds"),
            avg(when(F.abs(score) <= 1, score)).alias("mean_similarity"),
            count_if(F.abs(score) > 1).alias("unscaled_scores"),
        )
    )


def summarize_daily_failures(lines: DataFrame) -> DataFrame:
    """Summarize failures by day and error ``detail``: count, affected instances, time range and failure rate."""
    is_error = col("event_type") == ERROR
    per_instance = (
        _deduplicate_log_records(lines, FAILURE_DATA)
        .filter(col("event_type").isin(ERROR, GENERATION))
        .groupBy(
            _log_date(),
            is_error.alias("failed"),
            when(is_error, col("detail")).alias("detail"),
            "file_name",
        )
        .agg(
            count("*").alias("lines"),
            F.min("logged_at").alias("first"),
            F.max("logged_at").alias("last"),
        )
    )
    per_instance = materialize(per_instance, "attempts")
    attempts = per_instance.groupBy("log_date").agg(F.sum("lines").alias("attempts"))
    return (
        per_instance.filter("failed")
        .groupBy("log_date", "detail")
        .agg(
            F.sum("lines").alias("failures"),
            count("*").alias("instances"),
            F.min("first").alias("first_failed_at"),
            F.max("last").alias("last_failed_at"),
        )
        # Safe to broadcast: at most one row per calendar day.
        .join(broadcast(attempts), "log_date")
        .withColumn("failure_rate", col("failures") / col("attempts"))
        .drop("attempts")
    )


def summarize_similarity_by_rank(lines: DataFrame, k: int = 3) -> DataFrame:
    """Compute question counts, hit counts and similarity statistics per day and ``hit_rank`` up to ``k``.

    A request logged more than once with the same timestamp, e.g. by a rerun, is counted once.
    """
    score = get("top_scores", col("hit_rank") - 1)
    return (
        parse_log(lines, RANKING_DATA)
        .filter(col("event_type") == RETRIEVAL)
        .groupBy("logged_at", coalesce("request", "line"))
        .agg(F.max("top_scores").alias("top_scores"))
        .withColumn("hit_rank", explode(sequence(lit(1), lit(k))))
        .groupBy(_log_date().alias("asked_date"), "hit_rank")
        .agg(
            count("*").alias("questions"),
            count(score).alias("hits"),
            avg(score).alias("mean_similarity"),
            F.min(score).alias("min_similarity"),
            F.max(score).alias("max_similarity"),
        )
    )


def compute_latency_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate the daily median and tail latency of generation events."""
    generations = parse_log(lines).filter(col("event_type") == GENERATION)
    return estimate_quantiles_by_group(
        generations, _log_date(), col("latency_seconds"), unit="seconds"
    )


def paired_requests(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Return each retrieval with the ``answered_at`` and ``latency_seconds`` of its matching generation, if any.

    The log has no request id, so events are matched like nested parentheses. Within a file and query, a generation
    closes the latest open retrieval, which makes a retrieval's match the next line at the same nesting depth.
    To avoid a skewed window partition for a very common query, lines are matched within blocks first. Only the
    unmatched lines, at most two per block and depth, are then matched across blocks.
    """
    query_keys = ["file_name", "query"]
    block_keys = [*query_keys, "block_no"]
    is_retrieval = col("event_type") == RETRIEVAL
    depth_delta = when(is_retrieval, 1).otherwise(-1)
    reply_struct = struct(col("logged_at").alias("answered_at"), "latency_seconds")

    block_window = Window.partitionBy(block_keys).orderBy("line_no")
    depth_window = Window.partitionBy(*block_keys, "depth").orderBy("line_no")
    block_pairs = materialize(
        _deduplicate_log_records(lines)
        .filter(
            col("event_type").isin(RETRIEVAL, GENERATION) & col("query").isNotNull()
        )
        .drop("line", "is_valid")
        .withColumn("block_no", floor(col("line_no") / block_lines))
        .withColumn(
            "depth", F.sum(depth_delta).over(block_window) - is_retrieval.cast("int")
        )
        .withColumn("reply", when(is_retrieval, lead(reply_struct).over(depth_window)))
        .withColumn("place", row_number().over(depth_window))
        .filter(is_retrieval | (col("place") == 1)),
        "paired-requests",
    )

    unmatched = block_pairs.filter(col("reply").isNull())
    depth_offset = F.sum("net").over(
        Window.partitionBy(query_keys).orderBy("block_no")
    ) - col("net")
    block_depths = (
        unmatched.groupBy(block_keys)
        .agg(F.sum(depth_delta).alias("net"))
        .select(*block_keys, depth_offset.alias("base"))
    )
    cross_block_window = Window.partitionBy(
        *query_keys, col("base") + col("depth")
    ).orderBy("line_no")
    return (
        unmatched.join(block_depths, block_keys)
        .withColumn("reply", lead(reply_struct).over(cross_block_window))
        .filter(is_retrieval)
        .drop("base")
        .unionByName(block_pairs.filter(col("reply").isNotNull()))
        .select(
            "file_name", "line_no", "logged_at", "query", "similarity_score", "reply.*"
        )
    )


def find_unanswered_retrievals(
    lines: DataFrame, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Return the retrievals that have no matching generation."""
    return (
        paired_requests(lines, block_lines)
        .filter(isnull("answered_at"))
        .drop("answered_at", "latency_seconds")
    )


def compute_phase_latencies(
    lines: DataFrame, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Compute daily request counts and the latency of the retrieval and generation phases.

    Generation time is the interval between a request's two log lines; retrieval time is the remaining latency.
    """
    generation_seconds = (col("answered_at") - col("logged_at")).cast("decimal(18, 6)")
    return (
        paired_requests(lines, block_lines)
        .groupBy(_log_date())
        .agg(
            count("*").alias("requests"),
            count("answered_at").alias("answered"),
            avg(col("latency_seconds") - generation_seconds).alias(
                "mean_retrieval_seconds"
            ),
            try_divide(
                F.sum(generation_seconds).cast("double"), count("answered_at")
            ).alias("mean_generation_seconds"),
            F.max(generation_seconds).cast("double").alias("max_generation_seconds"),
        )
    )
