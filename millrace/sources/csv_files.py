"""Read and write standard CSV: UTF-8, a header in every file, quotes escaped by doubling.

By default, Spark escapes quotes with a backslash and trims whitespace; these options preserve
values unchanged. Nulls and empty strings are both written as empty fields and read back as null.
Set ``keep_empty`` on both write and read to quote empty strings so that they round-trip.
"""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.operators.cleaning import union_by_name
from millrace.sources.parquet import write_output
from millrace.storage import files

log = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Multiline CSV is not splittable, so cap the file size to limit the input of each read task.
_ROWS_PER_FILE = 1_000_000

_HEADER_BYTES = 2**12


def write_csv(rows: DataFrame, folder: str, keep_empty: bool = False) -> None:
    """Write ``rows`` as CSV part files in ``folder``, replacing any previous export."""
    writer = rows.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer = writer.option("emptyValue", '""' if keep_empty else "").mode("append")
    files.replace_export(rows.sparkSession, folder, writer.csv)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    keep_empty: bool = False,
    quoted_line_breaks: bool = True,
) -> DataFrame:
    """Read CSV, skipping headers and applying ``schema`` by column position without inference.

    Each file may use LF or CRLF line endings. If no field contains a line break, pass
    ``quoted_line_breaks=False`` so that large files can be split across tasks.
    """
    # Unquoted empty fields are always null. Quoted ones are too, unless nullValue is non-empty.
    options = _CSV_OPTIONS | {
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex if keep_empty else "",
    }
    single_line_df = spark.read.options(**options).csv(path, schema)
    if not quoted_line_breaks:
        return single_line_df
    # The parser only preserves quoted line breaks when lineSep is set explicitly.
    paths_by_line_ending = {}
    for file in single_line_df.inputFiles():
        paths_by_line_ending.setdefault(_detect_line_ending(spark, file), []).append(
            files.to_literal_path(file)
        )
    dfs = [
        spark.read.options(**options).csv(
            paths, schema, multiLine=True, lineSep=line_ending
        )
        for line_ending, paths in paths_by_line_ending.items()
    ]
    return union_by_name(dfs or [single_line_df])


def _detect_line_ending(spark: SparkSession, file: str) -> str:
    """Return the line ending (LF or CRLF) of the file's header row."""
    size = _HEADER_BYTES
    while (
        b"\n" not in (head := files.read_head_bytes(spark, file, size))
        and len(head) == size
    ):
        size *= 16
    return "\r\n" if head.partition(b"\n")[0].endswith(b"\r") else "\n"


def load_csv(
    spark: SparkSession, path: str, schema: StructType | str, table_path: str
) -> DataFrame:
    """Load CSV into Parquet at ``table_path``, log the row count and return the table.

    Every field is parsed, so a malformed record fails the load rather than a downstream query and
    leaves the table unchanged. Files are split across tasks unless a line has unbalanced quotes.
    """
    quote_count = F.length("value") - F.length(F.replace("value", F.lit('"')))
    has_open_quotes = not spark.read.text(path).filter(quote_count % 2 == 1).isEmpty()
    row_count = write_output(
        read_csv(spark, path, schema, quoted_line_breaks=has_open_quotes), table_path
    )
    log.info("loaded %d rows from %s", row_count, path)
    return spark.read.schema(schema).parquet(table_path)
