"""Entity resolution for subscriber accounts, from exact matching to probabilistic linkage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.parsing import parse_date
from millrace.learning.linkage import link_records
from millrace.operators.graph import connected_components, link_by_shared_columns
from millrace.operators.similarity import find_pairs_within_one_edit
from millrace.plans.subscribers.mart import with_contact
from millrace.sources.parquet import read_table
from millrace.storage.scratch import materialize


def _empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def _normalize_text(column: str) -> Column:
    """Trim and lowercase a column, converting empty strings to null."""
    return _empty_to_null(F.lower(F.trim(column)))


def _read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_contact(read_table(spark, data_dir, "students").dropna(subset=["uuid"]))


def duplicate_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of name, birth date and email that occur in more than one row."""
    students = with_contact(read_table(spark, data_dir, "students"))
    identities = students.groupBy("name", "dob", "email").agg(
        F.count("*").alias("row_count"),
        (F.count("*") - 1).alias("duplicates"),
        F.count_distinct("uuid").alias("uuid_count"),
        F.min("uuid").alias("first_uuid"),
    )
    return identities.filter("duplicates > 0")


def near_duplicate_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all account pairs with the same birth date and a name edit distance of at most 1."""
    students = read_table(spark, data_dir, "students").withColumn(
        "name", _normalize_text("name")
    )
    pairs = find_pairs_within_one_edit(students, "uuid", block="dob", text="name")
    return pairs.toDF("uuid_a", "uuid_b", "name_distance")


def subscriber_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts transitively linked by a shared email, or a shared name and birth date."""
    accounts = _read_accounts(spark, data_dir).select(
        "uuid",
        _normalize_text("email").alias("email"),
        _normalize_text("name").alias("name"),
        _empty_to_null(F.col("dob")).alias("dob"),
    )
    accounts = materialize(accounts)
    email_edges, name_edges = (
        link_by_shared_columns(accounts, "uuid", keys)
        for keys in (["email"], ["name", "dob"])
    )
    return connected_components(
        accounts.select("uuid").distinct(), email_edges.union(name_edges)
    )


def learned_subscriber_linkage(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Resolve accounts to people by probabilistic linkage on name, birth date, email and address.

    Match weights are estimated from the table itself. Returns one row per account with its
    ``person_id``, that person's number of ``accounts``, and the ``match_probability`` and
    ``evidence`` for its best match.
    """
    accounts = _read_accounts(spark, data_dir)
    clusters = link_records(
        accounts, "uuid", _comparison_keys(), threshold, identifying=["email"]
    )
    return clusters.withColumnsRenamed(
        {"cluster_id": "person_id", "cluster_size": "accounts"}
    )


def _comparison_keys() -> dict[str, tuple[Column, Column]]:
    """Return the partial-match key and the full-match key for each field."""

    def tokenize(text: Column) -> Column:
        return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)

    def join_tokens(tokens: Column) -> Column:
        return _empty_to_null(F.array_join(tokens, " "))

    name_tokens = tokenize(F.col("name"))
    dob = parse_date("dob")
    email = _normalize_text("email")
    month_and_day = F.sort_array(F.array(F.month(dob), F.dayofmonth(dob)))
    street = F.substring_index("mailing_address", ",", 1)
    return {
        # Match names phonetically, ignoring token order.
        "name": (
            join_tokens(F.sort_array(F.transform(name_tokens, F.soundex))),
            join_tokens(name_tokens),
        ),
        # Month and day may be swapped.
        "dob": (F.when(dob.isNotNull(), F.struct(F.year(dob), month_and_day)), dob),
        # Match on the local part, ignoring the domain, dots and any +tag.
        "email": (_empty_to_null(F.regexp_replace(email, r"(?s)[+@].*|\.", "")), email),
        # Match on the street line.
        "address": (
            join_tokens(tokenize(street)),
            join_tokens(tokenize(F.col("mailing_address"))),
        ),
    }
