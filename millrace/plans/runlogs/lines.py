"""Read and parse log lines in the format ``MM/dd/yyyy HH:mm:ss - LEVEL - [Version N: ]text``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import ColumnOrName
from millrace.functions.times import from_iso
from millrace.operators.cleaning import with_pushdown_barrier
from millrace.sources.parquet import contains_tables, read_table
from millrace.sources.text_files import read_numbered_lines

# The equivalent Python logging format, so that the refresh writes logs these jobs can parse.
LOG_FORMAT = "%(asctime)s - %(levelname)s - %(message)s"
LOG_TIME_FORMAT = "%m/%d/%Y %H:%M:%S"

_HEADER_PATTERN = (
    r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} - ([A-Z]++) - "
)
_VERSION_PATTERN = r"\AVersion ([0-9]{1,18}): "
_HEADER_TEMPLATE = "MM/dd/yyyy HH:mm:ss -  - "
_VERSION_TEMPLATE = "Version : "

_TEMP_COLUMNS = ("_level", "_time", "_message", "_digits")


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read ``run_logs`` if ``path`` contains tables; otherwise read each text file as one log."""
    if contains_tables(spark, path):
        return read_table(spark, path, "run_logs")
    lines = read_numbered_lines(spark, path)
    return lines.selectExpr("xxhash64(file) AS log_id", "line_no", "text AS line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` to add ``logged_at``, ``log_level``, ``message``, ``version`` and ``text``.

    ``text`` is the message without its version prefix. All five columns are null for malformed
    lines, including those with an invalid timestamp.
    """
    month, day, year, time_of_day = (
        F.substring("line", start, length)
        for start, length in ((1, 2), (4, 2), (7, 4), (11, 9))
    )
    iso_timestamp = F.concat(F.concat_ws("-", year, month, day), time_of_day)
    level, timestamp, message, version_str = (F.col(name) for name in _TEMP_COLUMNS)
    parsed = (
        lines.withColumn("_level", F.regexp_extract("line", _HEADER_PATTERN, 1))
        .withColumn("_time", F.when(level != "", from_iso(iso_timestamp)))
        .withColumn(
            "_message",
            F.when(
                timestamp.isNotNull(), _strip_prefix("line", _HEADER_TEMPLATE, level)
            ),
        )
        .withColumn("_digits", F.regexp_extract(message, _VERSION_PATTERN, 1))
    )
    return with_pushdown_barrier(
        parsed,
        logged_at=timestamp,
        log_level=F.when(timestamp.isNotNull(), level),
        message=message,
        version=F.when(version_str != "", version_str.cast("long")),
        text=F.when(
            version_str != "", _strip_prefix(message, _VERSION_TEMPLATE, version_str)
        ).otherwise(message),
    ).drop(*_TEMP_COLUMNS)


def _strip_prefix(text: ColumnOrName, template: str, value: Column) -> Column:
    """Strip a prefix from ``text`` whose length is that of ``template`` plus ``value``."""
    return F.substr(text, len(template) + F.length(value) + 1)
