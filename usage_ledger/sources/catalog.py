"""Register date-partitioned directories as external SQL tables."""

from pyspark.sql import DataFrame

from usage_ledger.sources.filesystem import qualify_path
from usage_ledger.sources.tables import DatePartitionedTable


def register_external_table(table: DatePartitionedTable, table_name: str) -> DataFrame:
    """Register ``table`` in the catalog as the external table ``table_name``. Dropping it does not delete the files."""
    table.spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({table.schema.toDDL()}) "
        "USING parquet PARTITIONED BY (usage_date) LOCATION :location",
        args={"name": table_name, "location": qualify_path(table.spark, table.path)},
    )
    return discover_partitions(table, table_name)


def discover_partitions(table: DatePartitionedTable, table_name: str) -> DataFrame:
    """Register newly written date partitions in the catalog and return the table."""
    table.spark.catalog.recoverPartitions(table_name)
    return table.spark.table(table_name)
