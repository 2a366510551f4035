"""Models that train on subscribers present in the prior snapshot and score new subscribers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import ColumnOrName
from millrace.functions.parsing import parse_decimal
from millrace.learning.regression import fit_linear_model, with_target_encoding
from millrace.operators.cleaning import tag_rows
from millrace.operators.duplicates import filter_unique_key_rows
from millrace.operators.joins import lookup_join
from millrace.plans.subscribers.mart import build_mart_df
from millrace.plans.subscribers.source import read_source
from millrace.sources.parquet import read_table
from millrace.storage.scratch import materialize


def _with_established_flag(accounts: DataFrame, data_dir: str) -> DataFrame:
    """Add an ``established`` flag that is true for accounts present in the prior snapshot."""
    prior_ids = (
        read_table(accounts.sparkSession, data_dir, "students_prior")
        .select("uuid")
        .distinct()
    )
    return lookup_join(
        accounts, tag_rows(prior_ids, established=True), ["uuid"]
    ).fillna({"established": False})


def _log_amount(amount: ColumnOrName) -> Column:
    """Apply log1p to limit the influence of outliers, treating nulls and negatives as 0."""
    return F.log1p(F.greatest(amount, F.lit(0)))


def path_completion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new subscriber's predicted path completion probability and actual outcome.

    Fits a logistic regression on courses taken, path length and job. Study time is excluded
    from the features.
    """
    df = build_mart_df(read_source(spark, data_dir)).selectExpr(
        "uuid",
        "job_id",
        "num_course_taken",
        "hours_to_complete",
        "_completed_path AS completed",
    )
    df = _with_established_flag(filter_unique_key_rows(df, ["uuid"]), data_dir)
    label = F.when(F.col("established"), F.col("completed").cast("int"))
    df = materialize(df.filter("hours_to_complete > 0").withColumn("label", label))

    log_courses = _log_amount("num_course_taken")
    features = {
        "courses": log_courses,
        "courses_squared": log_courses * log_courses,
        "no_courses": (log_courses == 0).cast("int"),
        "path_length": _log_amount("hours_to_complete"),
    }
    df = with_target_encoding(df, "job_id", "label", "job").withColumns(features)
    probability = fit_linear_model(
        df, [*features, "job"], "label", "binomial", fallback=0.5
    )
    return df.filter("NOT established").select(
        "uuid", "completed", probability.alias("probability")
    )


def impute_courses_taken(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing course counts from study time and job instead of filling with zero.

    Trains on established subscribers. New subscribers with known counts form the test set.
    """
    students = read_table(spark, data_dir, "students").distinct()
    df = students.select(
        "uuid",
        parse_decimal("num_course_taken").alias("actual"),
        parse_decimal("time_spent_hrs").alias("hours"),
        parse_decimal("job_id").cast("long").alias("job_id"),
    )
    df = _with_established_flag(filter_unique_key_rows(df, ["uuid"]), data_dir)
    df = materialize(
        df.withColumn("label", F.when(F.col("established"), F.col("actual")))
    )

    hours_missing = F.isnull("hours").cast("int")
    features = {
        "study_time": _log_amount("hours"),
        "no_study_time": hours_missing,
        "job_without_study_time": F.col("job") * hours_missing,
    }
    df = with_target_encoding(df, "job_id", "label", "job").withColumns(features)
    estimate = fit_linear_model(
        df, [*features, "job"], "label", "gaussian", fallback=0.0
    )
    data_split = F.when(F.isnull("actual"), "missing").when(
        F.col("established"), "train"
    )
    return df.withColumn("estimate", F.greatest(estimate, F.lit(0.0))).select(
        "uuid",
        data_split.otherwise("test").alias("data_split"),
        "actual",
        "estimate",
        F.coalesce("actual", "estimate").alias("filled"),
    )
