"""Build the vocabulary of a corpus: its distinct words made up of ASCII letters.

Words are partially aggregated before the shuffle, so common words do not cause skew.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.sketches import distinct_estimate
from millrace.functions.text import ascii_words
from millrace.operators.ordered import with_global_row_number
from millrace.sources.parquet import contains_tables, read_table
from millrace.sources.text_files import read_text, write_lines
from millrace.storage import files
from millrace.storage.scratch import new_scratch_path


def word_length() -> Column:
    """Return the length of the ``word`` column, aliased as ``word_length``."""
    return F.length("word").cast("long").alias("word_length")


def extract_lowercase_words(corpus: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``text`` into one row per word, with ``keep_cols`` and the lowercase ``word``."""
    tokens = corpus.select(*keep_cols, F.explode(ascii_words("text")).alias("word"))
    return tokens.withColumn("word", F.lower("word"))


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``documents`` table if ``path`` contains tables, otherwise UTF-8 text lines."""
    if contains_tables(spark, path):
        return read_table(spark, path, "documents")
    return read_text(spark, path)


def build_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the vocabulary sorted by length, then word, and return it with line numbers."""
    words = extract_lowercase_words(read_corpus(spark, data_dir)).distinct()
    numbered = with_global_row_number(
        words.select("word", word_length()), ["word_length", "word"], "line_no"
    )
    output_dir = output_dir or new_scratch_path(spark, "vocabulary")
    write_lines(numbered, "word", ["line_no"], files.join(output_dir, "word_list"))
    return numbered


def words_of_length(spark: SparkSession, data_dir: str, length: int = 5) -> DataFrame:
    """Return uppercased words of the given length with their occurrence and document counts."""
    tokens = read_table(spark, data_dir, "documents").select(
        "doc_id", F.explode(ascii_words("text", length)).alias("token")
    )
    return tokens.groupBy(F.upper("token").alias("word")).agg(
        F.count("*").alias("occurrences"),
        F.count_distinct("doc_id").alias("document_count"),
    )


def export_words_of_length(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, length: int = 5
) -> DataFrame:
    """Export uppercased words of the given length as sorted text and return the written lines."""
    folder = files.join(
        output_dir or new_scratch_path(spark, "words"), f"words_of_{length}"
    )
    write_lines(
        words_of_length(spark, data_dir, length).select("word"),
        "word",
        ["word"],
        folder,
    )
    return read_text(spark, folder).select(F.col("text").alias("word"))


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the corpus."""
    words = extract_lowercase_words(read_corpus(spark, data_dir))
    return words.groupBy("word").agg(F.count("*").alias("occurrences"))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact token count and approximate distinct word count per word length."""
    words = extract_lowercase_words(read_corpus(spark, data_dir))
    return words.groupBy(word_length()).agg(
        F.count("*").alias("tokens"), distinct_estimate("word").alias("word_estimate")
    )
