"""Build the subscriber mart: clean and denormalize three raw tables into one for analysts."""

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millrace.functions.measures import exceeds, total
from millrace.operators.cleaning import cast_numeric, fill_defaults, union_with_source
from millrace.operators.duplicates import count_duplicates, deduplicate_with_counts
from millrace.operators.joins import star_join
from millrace.operators.quality import null_cells
from millrace.plans.subscribers.source import SubscriberSource, read_source
from millrace.session import run_concurrently
from millrace.sources.csv_files import write_csv
from millrace.sources.json_records import unpack_fields
from millrace.sources.parquet import store, write_output
from millrace.storage import files
from millrace.storage.scratch import cached, new_scratch_path
from millrace.tables.releases import ReleaseStore

log = logging.getLogger(__name__)

# Output directory names within a release.
TABLE = "students_data"
CSV_EXPORT = "students_data_csv"
REJECTED_TABLE = "rejected_students"
UNREADABLE_CONTACTS_TABLE = "unreadable_contacts"

CONTACT_FIELDS = ("mailing_address", "email")
NUMBER_TYPES = {
    "job_id": "bigint",
    "num_course_taken": "bigint",
    "career_path_id": "bigint",
    "time_spent_hrs": "double",
}
STUDENT_COLUMNS = ("uuid", "name", "dob", "sex", *CONTACT_FIELDS, *NUMBER_TYPES)
COURSE_DEFAULTS = {"career_path_name": "Unknown", "hours_to_complete": 0}
JOB_DEFAULTS = {"job_category": "Unknown", "avg_salary": 0}


def with_contact(students: DataFrame) -> DataFrame:
    """Extract address and email from ``contact_info``, flagging failures as ``unreadable``."""
    return unpack_fields(students, "contact_info", CONTACT_FIELDS, flag="unreadable")


def cast_numeric_columns(
    students: DataFrame, types: Mapping[str, str] = NUMBER_TYPES
) -> DataFrame:
    """Cast numeric string columns to their target types, filling nulls with 0.

    Rows with an unparseable value are flagged as ``rejected``.
    """
    students = students.withColumnRenamed("current_career_path_id", "career_path_id")
    return cast_numeric(
        fill_defaults(students, dict.fromkeys(types, 0)), types, flag="rejected"
    )


def clean_students(students: DataFrame) -> DataFrame:
    """Cast numeric columns, flatten contact fields and drop rejected rows."""
    return _filter_accepted(with_contact(cast_numeric_columns(students)))


def _filter_accepted(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(~F.col("rejected")).select(*STUDENT_COLUMNS)


def join_dimensions(students: DataFrame, source: SubscriberSource) -> DataFrame:
    """Join cleaned students to their career path and job. Duplicate dimension keys fan out rows."""
    return star_join(
        students,
        {
            "career_path_id": source.courses.distinct(),
            "job_id": source.student_jobs.distinct(),
        },
    )


def enrich(students: DataFrame, source: SubscriberSource) -> DataFrame:
    """Join the dimensions, fill their nulls with defaults and add the path completion flag.

    Completion takes strictly more hours than the path requires. An unknown path requires 0 hours.
    """
    filled_df = fill_defaults(
        join_dimensions(students, source), COURSE_DEFAULTS | JOB_DEFAULTS
    )
    return filled_df.withColumn(
        "_completed_path", exceeds("time_spent_hrs", "hours_to_complete")
    )


def build_mart_df(source: SubscriberSource) -> DataFrame:
    """Build the mart as a lazy DataFrame so reports can query it without writing files."""
    return enrich(clean_students(source.students.distinct()), source)


@dataclass(frozen=True)
class MartReport:
    """Row counts and data quality metrics from a single mart build."""

    duplicates: dict[str, int]
    unreadable_contacts: int
    rejected_rows: int
    rows_before_join: int
    table_rows: int
    completed_rows: int
    null_cells: int

    def log(self, prefix: str = "") -> None:
        """Log the metrics in the message format that the run-log reports parse."""
        for table, count in self.duplicates.items():
            if count:
                log.warning("%sduplicates in %s: %d", prefix, table, count)
        log.info("%srows before join: %d", prefix, self.rows_before_join)
        log.info("%srows after join: %d", prefix, self.table_rows)
        if self.null_cells:
            log.warning("%snull cells: %d", prefix, self.null_cells)
        error_counts = {
            "rows with unreadable contact_info": self.unreadable_contacts,
            "rows rejected for text that is no number": self.rejected_rows,
            "rows added by the joins": self.table_rows - self.rows_before_join,
        }
        for message, count in error_counts.items():
            if count:
                log.error("%s%s: %d", prefix, message, count)


def write_mart(source: SubscriberSource, folder: str) -> MartReport:
    """Write the mart table, its CSV export and error tables of flagged raw rows to ``folder``."""
    students = deduplicate_with_counts(source.students)
    students = students.withColumn("raw", F.struct(*source.students.columns))
    parsed_df = with_contact(cast_numeric_columns(students)).drop("contact_info")
    parsed_df = parsed_df.withColumn(
        "raw", F.when(F.col("rejected") | F.col("unreadable"), F.col("raw"))
    )

    def write_flagged_rows(flag_column: str, table_name: str) -> int:
        return write_output(
            parsed_df.filter(flag_column).select("raw.*"),
            files.join(folder, table_name),
        )

    with cached(parsed_df):
        [(distinct_count, input_count)] = parsed_df.agg(
            F.count("*"), total("copies")
        ).collect()
        metrics, rejected_count, unreadable_count, dimension_duplicates = (
            run_concurrently(
                parsed_df.sparkSession,
                lambda: _write_table(
                    enrich(_filter_accepted(parsed_df), source), folder
                ),
                lambda: write_flagged_rows("rejected", REJECTED_TABLE),
                lambda: write_flagged_rows("unreadable", UNREADABLE_CONTACTS_TABLE),
                lambda: _count_dimension_duplicates(source),
            )
        )
    return MartReport(
        duplicates={"students": input_count - distinct_count, **dimension_duplicates},
        unreadable_contacts=unreadable_count,
        rejected_rows=rejected_count,
        rows_before_join=distinct_count - rejected_count,
        **metrics,
    )


def _write_table(mart_df: DataFrame, folder: str) -> dict[str, int]:
    """Write the mart and its CSV export, observing metrics on write to avoid a second pass."""
    observation = Observation()
    mart_df = mart_df.observe(
        observation,
        F.count("*").alias("table_rows"),
        F.count_if("_completed_path").alias("completed_rows"),
        null_cells(mart_df).alias("null_cells"),
    )
    write_csv(store(mart_df, files.join(folder, TABLE)), files.join(folder, CSV_EXPORT))
    return observation.get


def _count_dimension_duplicates(source: SubscriberSource) -> dict[str, int]:
    counts = {
        name: count_duplicates(getattr(source, name))
        for name in ("courses", "student_jobs")
    }
    return dict(
        union_with_source(counts, "name").select("name", "duplicate_rows").collect()
    )


def read_published(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read the mart from the current release in ``folder``, or return ``None`` if there is none."""
    release = ReleaseStore(spark, folder).current()
    return release and spark.read.parquet(files.join(release.folder, TABLE))


def subscriber_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and publish the mart and its CSV export, replacing the previous release."""
    release_store = ReleaseStore(
        spark, output_dir or new_scratch_path(spark, "subscriber-mart")
    )
    draft_dir = release_store.new_draft()
    report = write_mart(read_source(spark, data_dir), draft_dir)
    report.log()
    release_store.publish(draft_dir, {"output": asdict(report)})
    return read_published(spark, release_store.folder)
