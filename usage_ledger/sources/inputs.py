"""Reader for the input tables, each stored as ``<table_name>.parquet`` in a single directory."""

from pyspark.sql import DataFrame, SparkSession

from usage_ledger import schemas

INPUT_SCHEMAS = {
    "billing_events": schemas.EVENT,
    "late_events": schemas.EVENT,
    "billing_lines": schemas.TEXT_LINE,
    "cost_messages": schemas.MESSAGE,
    "dim_account": schemas.ACCOUNT,
    "account_updates": schemas.ACCOUNT_UPDATE,
    "dim_service": schemas.SERVICE,
    "dim_region": schemas.REGION,
    "anomaly_chunks": schemas.EMBEDDED_ARCHIVED_CHUNK,
    "cost_questions": schemas.QUESTION,
    "request_log": schemas.TEXT_LINE,
}


def read_input(
    spark: SparkSession, folder: str, table_name: str, keep_others: bool = False
) -> DataFrame:
    """Read an input table and validate its schema, dropping extra columns unless ``keep_others`` is set."""
    return schemas.conform(
        spark.read.parquet(f"{folder}/{table_name}.parquet"),
        INPUT_SCHEMAS[table_name],
        keep_others,
    )
