"""Jobs that run each operator on a full table with production settings.

Each job takes a Spark session and a data directory. Jobs that train a model hold out a fixed fold
of the documents, selected by a checksum of the id, for measuring accuracy.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.embeddings import cluster_embeddings
from millrace.llm.jaccard import cluster_by_jaccard
from millrace.llm.language import fit_language_profiles
from millrace.llm.language_model import score_texts
from millrace.llm.merge_dropout import SentencePieceCodec
from millrace.llm.packing import tokenize_into_pieces, pack_pieces
from millrace.llm.quality import QualityModel, fit_quality_model
from millrace.llm.search import build_index
from millrace.llm.token_counts import with_token_counts
from millrace.llm.url_filter import ALLOW, BLOCK, classify_pages
from millrace.sources.literals import literal_table
from millrace.sources.parquet import table_path

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096

PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 1

MIN_QUALITY = 0.5

# URL filter rules as (host, path prefix, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` is in ``fold``, using the CRC-32 of its string. False if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def train_corpus_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality model with one third held out, using only positive labels (quality = 1)."""
    return fit_quality_model(docs.filter(~in_fold(3, 1)), labels.filter("quality = 1"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from 0 to 1 using positive-unlabelled learning."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_corpus_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    scored = docs.select(
        "doc_id", in_fold(3, 1).alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.75 on five-word shingles."""
    return cluster_by_jaccard(read_corpus_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with hyperdimensional profiles fit on 80% of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    prediction = (
        fit_language_profiles(docs.filter(~held_out)).identify("text").alias("found")
    )
    return docs.select("doc_id", held_out.alias("held_out"), prediction).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings at cosine similarity >= 0.95 and mark one per cluster as kept."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, flagging documents that exceed the context length."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_token_counts(docs, SENTENCEPIECE_MODEL, tokenizer_dir).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 2
) -> DataFrame:
    """Compute document log10 probabilities under an interpolated model fit on 90% of the corpus."""
    scores = score_texts(
        read_corpus_table(spark, data_dir, "documents"), ~in_fold(10, 0), order
    )
    return scores.withColumn("trained", ~F.col("trained")).withColumnRenamed(
        "trained", "held_out"
    )


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in the packed sequences, replacing token ids with a checksum."""
    pieces = tokenize_into_pieces(
        docs, PACKING_TOKENIZER, EOS_TOKEN_ID, SEQUENCE_TOKENS, tokenizer_dir
    )
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(digests, SEQUENCE_TOKENS).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the layout of all documents packed into 2048-token training sequences."""
    return build_packing_layout(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def similar_documents(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` BM25 matches, using the full text of every 20th document as a query."""
    docs = read_corpus_table(spark, data_dir, "documents")
    queries = docs.filter("doc_id % 20 = 0").select(
        F.col("doc_id").alias("query_id"), "text"
    )
    return build_index(docs).search(queries, k)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each page is allowed by the URL rules, falling back to its host's links."""
    rules = literal_table(spark, URL_RULES, "host string, path string, verdict string")
    return classify_pages(read_corpus_table(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def sampled_segmentations(
    spark: SparkSession,
    data_dir: str,
    dropout: float = 0.1,
    seed: int = 0,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize each document with BPE merge dropout and check that its ids decode losslessly."""
    codec = SentencePieceCodec(spark, SENTENCEPIECE_MODEL, tokenizer_dir)
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = docs.withColumn(
        "trip", codec.round_trip("text", dropout, seed, F.col("doc_id"))
    )
    return encoded.select("doc_id", "trip.*").select(
        "doc_id",
        "ids",
        F.coalesce(F.array_size("ids"), F.lit(0)).cast("bigint").alias("n_tokens"),
        "lossless",
    )
