"""Read and write database tables over JDBC."""

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_col: str,
    pieces: int,
    **options: str,
) -> DataFrame:
    """Read a full table over ``pieces`` parallel connections, partitioned by an integer column.

    Identifiers must follow the database's SQL dialect. Partition bounds are queried from the
    database, and rows with a null partition column are included.
    """
    bounds_query = (
        f"SELECT MIN({partition_col}) AS low, MAX({partition_col}) AS high FROM {table}"
    )
    lower_bound, upper_bound = spark.read.jdbc(
        url, f"({bounds_query}) bounds", properties=options
    ).first()
    if lower_bound is None:
        return spark.read.jdbc(url, table, properties=options)
    return spark.read.jdbc(
        url,
        table,
        partition_col,
        int(lower_bound),
        int(upper_bound),
        pieces,
        properties=options,
    )


def replace_jdbc_table(
    df: DataFrame, url: str, table: str, max_connections: int = 8, **options: str
) -> None:
    """Overwrite a table's schema and data, using at most ``max_connections`` connections."""
    df.write.option("numPartitions", max_connections).jdbc(
        url, table, "overwrite", options
    )
