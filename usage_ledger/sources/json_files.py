"""JSON readers and writers for exchanging chunks with other tools."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from usage_ledger.functions.json_fields import encode_json


def write_json_lines(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Overwrite ``path`` with ``df`` in JSON Lines format and read the result back."""
    df.write.mode("overwrite").json(
        path, compression=compression, ignoreNullFields=False
    )
    return df.sparkSession.read.json(path, schema=df.schema, mode="FAILFAST")


def write_json_arrays(
    df: DataFrame, path: str, key: str, rows_per_file: int = 20_000
) -> None:
    """Write ``df`` to a new directory, with one JSON array of objects per file.

    JSON array files are not splittable, so rows are hash-partitioned by their unique ``key`` into enough files
    to keep each near ``rows_per_file`` rows.
    """
    num_files = max(1, math.ceil(df.count() / rows_per_file))
    (
        df.groupBy(pmod(xxhash64(key), lit(num_files)))
        .agg(encode_json(collect_list(struct(df.columns))).alias("array"))
        .select("array")
        .write.option("maxRecordsPerFile", 1)
        .text(path)
    )


def read_json_arrays(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read compact or pretty-printed JSON array files, returning one row per object."""
    return spark.read.json(path, schema=schema, multiLine=True, mode="FAILFAST")
