"""Schema definitions for the input and stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from usage_ledger.errors import SchemaMismatchError

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(38, 2)
EMBEDDING = ArrayType(FloatType())
VECTOR = ArrayType(DOUBLE)


def record(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


EVENT = record(
    event_id=STRING,
    usage_date=DATE,
    account_id=STRING,
    service_name=STRING,
    cost_usd=DOUBLE,
    ingestion_date=DATE,
)
# Fields that distinguish event versions, in order of precedence. The maximum value is the current version.
EVENT_VERSION = record(
    ingestion_date=DATE,
    cost_usd=DOUBLE,
    usage_date=DATE,
    account_id=STRING,
    service_name=STRING,
)
EVENT_CHANGE = record(event_id=STRING, old=EVENT_VERSION, new=EVENT_VERSION)
FACT_KEY = ["account_id", "service_name", "usage_date"]
FACT = record(
    account_id=STRING, service_name=STRING, usage_date=DATE, total_cost_usd=MONEY
)
ACCOUNT_DAY_KEY = ["account_id", "usage_date"]
ACCOUNT_DAY = record(account_id=STRING, usage_date=DATE, total_cost_usd=MONEY)
PUBLISHED = record(
    ACCOUNT_DAY, data_complete=BOOLEAN, published_at=TIMESTAMP, run_date=DATE
)
DAY_VALIDATION = record(
    usage_date=DATE,
    row_count=LONG,
    null_accounts=LONG,
    negative_totals=LONG,
    null_totals=LONG,
    passed=BOOLEAN,
    data_complete=BOOLEAN,
)
DAY_RANGE = record(first=DATE, last=DATE)
DAY_DIGEST = record(usage_date=DATE, row_count=LONG, digest=STRING)
STAGE_RECORD = record(
    logged_at=TIMESTAMP,
    run_id=STRING,
    run_date=DATE,
    stage=STRING,
    row_count=LONG,
    total_cost_usd=MONEY,
    withheld_days=ArrayType(DATE),
)

OWNERSHIP = record(org=STRING, billing_owner=STRING, region_code=STRING)
ACCOUNT = record(record(account_id=STRING), OWNERSHIP)
UPDATE_METADATA = record(changed_at=TIMESTAMP_NTZ, update_id=LONG)
ACCOUNT_UPDATE = record(ACCOUNT, UPDATE_METADATA)
SERVICE = record(service_name=STRING, service_category=STRING, pricing_model=STRING)
REGION = record(region_code=STRING, geography=STRING)

TEXT_LINE = record(file_name=STRING, line_no=LONG, line=STRING)
REJECTED_LINE = record(file_name=STRING, line=STRING, reason=STRING)
FILE_LOAD_SUMMARY = record(
    file_name=STRING,
    accepted_lines=LONG,
    skipped_lines=LONG,
    rejected_lines=LONG,
    accepted_cost_usd=MONEY,
)

MESSAGE = record(
    topic=STRING,
    partition_no=LONG,
    offset_no=LONG,
    sent_at=TIMESTAMP_NTZ,
    received_at=TIMESTAMP_NTZ,
    payload=STRING,
)
MESSAGE_POSITION = record(partition_no=LONG, offset_no=LONG, received_at=TIMESTAMP_NTZ)
REJECTED_MESSAGE = record(MESSAGE_POSITION, payload=STRING, reason=STRING)
COST_PAYLOAD = record(account_id=STRING, service=STRING, cost=DOUBLE)
# The message position columns are null for events ingested from files.
RAW_EVENT = record(MESSAGE_POSITION, EVENT)
DECODED_COST = record(MESSAGE_POSITION, COST_PAYLOAD, malformed=BOOLEAN)
LIVE_CHARGE = record(
    MESSAGE_POSITION,
    account_id=STRING,
    service_name=STRING,
    usage_date=DATE,
    cost_usd=DOUBLE,
)

_LIVE_TOTAL = record(message_count=LONG, total_cost_usd=MONEY)
PREVIEW = record(
    record(account_id=STRING, service_name=STRING, usage_date=DATE),
    _LIVE_TOTAL,
    data_complete=BOOLEAN,
)
CLOSED_DAY = record(
    record(account_id=STRING, usage_date=DATE),
    _LIVE_TOTAL,
    late_count=LONG,
    late_cost_usd=MONEY,
)
BROKER_WATERMARK = record(last_received_on=DATE)
DAY_AGGREGATE = record(CLOSED_DAY, BROKER_WATERMARK)
HOURLY_SPEND = record(
    record(hour_start=TIMESTAMP_NTZ, org=STRING, service_category=STRING), _LIVE_TOTAL
)
SPEND_ALERT = record(
    account_id=STRING, usage_date=DATE, live_cost_usd=MONEY, mean_cost_usd=DOUBLE
)

# Exchanged and archived chunks store all document fields as strings, including dates and amounts.
CHUNK_DOCUMENT = record(
    account_id=STRING,
    service_name=STRING,
    usage_date=STRING,
    total_cost_usd=STRING,
    text=STRING,
)
ARCHIVED_CHUNK = record(record(chunk_id=LONG), CHUNK_DOCUMENT)
EMBEDDED_ARCHIVED_CHUNK = record(ARCHIVED_CHUNK, embedding=EMBEDDING)
QUESTION = record(
    question_id=LONG, asked_at=TIMESTAMP_NTZ, query=STRING, embedding=EMBEDDING
)
# Request, ranking and failure fields in a log line's data object.
REQUEST_DATA = record(query=STRING, similarity_score=DOUBLE, latency_seconds=DOUBLE)
RANKING_DATA = record(request=STRING, top_scores=VECTOR)
FAILURE_DATA = record(detail=STRING)
PARSED_REQUEST = record(
    record(file_name=STRING, line_no=LONG, logged_at=TIMESTAMP_NTZ, event_type=STRING),
    REQUEST_DATA,
)
ANSWER_RESPONSE = record(
    question_id=LONG,
    explanation=STRING,
    retrieved_context_count=INT,
    context_ids=ArrayType(STRING),
    latency_ms=LONG,
    answer_error=STRING,
)


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        return _is_compatible_type(actual.elementType, expected.elementType)
    if actual == expected or isinstance(actual, NullType):
        return True
    if isinstance(expected, FractionalType):
        return isinstance(actual, NumericType)
    if expected == LONG:
        return isinstance(actual, IntegralType)
    return expected == TIMESTAMP_NTZ and actual == TIMESTAMP


def conform(df: DataFrame, schema: StructType, keep_others: bool = False) -> DataFrame:
    """Validate ``df`` and cast it to ``schema``, dropping extra columns unless ``keep_others`` is set.

    Raises ``SchemaMismatchError`` if a column is missing or has an incompatible type. Numeric types may differ
    in width. Strings are never coerced, because that would turn invalid values into nulls.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    expected_types = {field.name: field.dataType for field in schema}
    if list(actual_types.items()) == list(expected_types.items()):
        return df
    errors = [
        f"{name} is missing" for name in expected_types if name not in actual_types
    ] + [
        f"{name} is {actual_types[name].simpleString()}, not {data_type.simpleString()}"
        for name, data_type in expected_types.items()
        if name in actual_types
        and not _is_compatible_type(actual_types[name], data_type)
    ]
    if errors:
        raise SchemaMismatchError("; ".join(errors))
    cast_columns = {
        name: col(name).cast(data_type).alias(name)
        for name, data_type in expected_types.items()
    }
    return (
        df.withColumns(cast_columns)
        if keep_others
        else df.select(*cast_columns.values())
    )
