"""Read and write UTF-8 text files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import ColumnOrName
from millrace.operators.ordered import Groups, running_sum
from millrace.storage import files


def read_text(spark: SparkSession, path: str, whole_files: bool = False) -> DataFrame:
    """Read text into ``file`` and ``text`` columns, with one row per line or per file.

    Reading by line splits large files across tasks. With ``whole_files``, each file must fit in
    a single row.
    """
    return spark.read.text(path, wholetext=whole_files).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("text")
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file``, ``line_no`` and ``text``, numbering each file from 1 across input splits."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("text"),
    )
    line_counter = {"line_no": running_sum(F.lit(1))}
    numbered = Groups.of(lines, ["file"]).scan(["split", "place"], line_counter)
    return numbered.select("file", "line_no", "text")


def write_lines(
    df: DataFrame, column: str, order_by: Sequence[ColumnOrName], folder: str
) -> None:
    """Write one value per line, replacing any previous export.

    Lines are globally sorted by ``order_by`` when the part files are read in filename order.
    """
    writer = df.orderBy(*order_by).select(column).write.mode("append")
    files.replace_export(df.sparkSession, folder, writer.text)
