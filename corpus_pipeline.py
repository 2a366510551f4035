"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the source table directory.
The first three stages filter documents and leave their columns unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.jaccard import drop_near_duplicates
from millrace.llm.jobs import (
    MIN_QUALITY,
    build_packing_layout,
    train_corpus_quality_model,
    read_corpus_table,
)
from millrace.llm.language import fit_language_profiles
from millrace.storage.scratch import materialize

# About three times the cosine similarity of unrelated 2048-dimensional profiles (roughly 0.02).
MIN_LANGUAGE_SCORE = 0.07


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts.

    The classifier is trained on ``docs`` and the documents marked as good in the ``labels`` table.
    Without positive labels, every text containing a word is kept. Duplicate rows are kept or
    dropped together.
    """
    model = train_corpus_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") >= MIN_QUALITY)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus.

    Language profiles are fitted on documents with a non-null ``lang``. If there are none,
    all documents are kept. Duplicate rows are kept or dropped together.
    """
    profiles = fit_language_profiles(docs)
    if not profiles.languages:
        return docs
    return docs.filter(profiles.identify("text")["score"] >= MIN_LANGUAGE_SCORE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact or near duplicates.

    Identical rows are kept once. Rows with no words or no id belong to no group and are retained.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return one row per document segment."""
    return build_packing_layout(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. An empty table produces an empty result.

    Each stage's output is materialised as Parquet in the shared directory for the next to read.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
