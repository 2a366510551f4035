"""Streaming job that incrementally builds a vocabulary from documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.words.vocabulary import extract_lowercase_words, word_length
from millrace.storage import files
from millrace.storage.scratch import new_scratch_path
from millrace.streaming.feeds import upsert_stream_aggregates, read_stream
from millrace.streaming.sinks import ChangeLog


def stream_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain and return the vocabulary table, with the lowest document ID for each word."""
    output_dir = output_dir or new_scratch_path(spark, "vocabulary-stream")
    documents = read_stream(spark, data_dir, "documents")
    words = (
        extract_lowercase_words(documents, "doc_id")
        .groupBy("word")
        .agg(word_length(), F.min("doc_id").alias("first_doc_id"))
    )
    table = ChangeLog(spark, files.join(output_dir, "vocabulary"), ["word"])
    upsert_stream_aggregates(table, words, output_dir)
    return table.read()
