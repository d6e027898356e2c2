"""Text file sources with one row per line.

CSV exports and logs are read as plain lines and parsed afterwards, so that a malformed line keeps its raw
text for quarantine and an unclosed quote can't corrupt the parsing of subsequent lines.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    substr,
    substring_index,
    url_decode,
    url_encode,
)

from usage_ledger.session import default_settings
from usage_ledger.workspace import materialize

_IGNORE_SINK_METADATA_KEY = "spark.sql.streaming.fileStreamSink.ignoreMetadata"


@dataclass(frozen=True)
class TextFiles:
    """Reads the files at a path or glob as rows of ``file_name`` and ``line``."""

    spark: SparkSession
    path: str

    def _lines(self, reader) -> DataFrame:
        return reader.text(self.path).selectExpr(
            "_metadata.file_name AS file_name", "value AS line"
        )

    def read(self) -> DataFrame:
        # Spark would otherwise treat a glob as a streaming sink directory and log a stack trace when it isn't found.
        with default_settings(
            self.spark, {_IGNORE_SINK_METADATA_KEY: "true"} if "*" in self.path else {}
        ):
            return self._lines(self.spark.read)

    def stream(self) -> DataFrame:
        """Stream lines from files as they arrive, reading each file once."""
        return self._lines(self.spark.readStream)


class RestoredFiles(TextFiles):
    """Files restored from a table of lines.

    Each file is a directory of part files, so large files can be written in parallel. Line order isn't preserved.
    Directories are named by hash because the original file name may be too long. The file name is prefixed to each
    line instead, which also stops the reader from stripping a byte-order mark at the start of a part file.
    """

    def add(self, lines: DataFrame) -> None:
        prefixed_line = concat(url_encode("file_name"), lit(" "), "line")
        parts = lines.select(
            md5("file_name").alias("file"), prefixed_line.alias("named")
        ).hint("rebalance", "file")
        parts.write.mode("append").partitionBy("file").text(self.path, lineSep="\n")

    def _lines(self, reader) -> DataFrame:
        parts = reader.text(self.path, lineSep="\n", recursiveFileLookup=True)
        encoded_name = substring_index("value", " ", 1)
        return parts.select(
            url_decode(encoded_name).alias("file_name"),
            substr("value", length(encoded_name) + 2).alias("line"),
        )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under ``path`` as ``file_name`` (the full path), ``line_no`` (1-based) and ``line``.

    Large files are still read in parallel: lines are numbered within each input split, then offset by the
    line count of the preceding splits.
    """
    raw_lines = spark.read.text(path, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line"),
    )
    lines = materialize(raw_lines, "lines")
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    ) - col("lines")
    split_offsets = (
        lines.groupBy("file_name", "split")
        .agg(count("*").alias("lines"), F.min("position").alias("first"))
        .select("file_name", "split", (lines_before + 1 - col("first")).alias("shift"))
    )
    return lines.join(split_offsets, ["file_name", "split"]).select(
        "file_name", (col("position") + col("shift")).alias("line_no"), "line"
    )
