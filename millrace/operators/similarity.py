"""Exact similarity join for edit distance <= 1, without comparing all pairs in a block."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import lookup_join, semi_join
from millrace.storage.scratch import materialize

# Cap the number of masks per text so that the cost stays linear in the text length.
_MAX_MASKS = 64


def find_pairs_within_one_edit(
    df: DataFrame, id_column: str, block: str, text: str, ids_per_tile: int = 500
) -> DataFrame:
    """Return all pairs ``id_a < id_b`` with the same ``block`` and ``text`` within one edit.

    An edit inserts, deletes or replaces one code point. An id may have several rows; ``distance``
    is the minimum across them. The cost scales with the input and output sizes: distinct texts
    are matched first, and only matches are expanded to their ids.
    """
    id_texts = materialize(
        df.select(id_column, block, text)
        .toDF("id", "block", "text")
        .dropna()
        .distinct()
    )
    texts = id_texts.groupBy("block", "text").agg(F.count("*").alias("ids"))
    texts = texts.withColumn("tiles", F.ceil(F.col("ids") / ids_per_tile))
    exact_matches = texts.filter("ids > 1").selectExpr(
        "block",
        "text AS text_a",
        "tiles AS tiles_a",
        "text AS text_b",
        "tiles AS tiles_b",
    )
    matches = exact_matches.unionByName(
        _find_similar_text_pairs(materialize(_filter_candidate_texts(texts)))
    )
    return _expand_to_id_pairs(materialize(matches), id_texts)


def _build_masked_signatures(
    texts: DataFrame, extra_lengths: list[int], masks: int = _MAX_MASKS
) -> DataFrame:
    """Generate one hash ``signature`` per text and masked segment.

    The segments divide a ``frame``, the text length plus an extra length. Using the frame of the
    longer text, two texts one edit apart share the prefix and suffix around the edited segment.
    For frames up to ``masks`` long, each segment is one character, so only true matches collide.
    """
    frame = F.col("frame")
    width = F.col("width")
    start = F.col("start")
    return (
        texts.withColumn("extra", F.explode(F.lit(extra_lengths)))
        .withColumn("frame", F.length("text") + F.col("extra"))
        .filter(frame > 0)
        .withColumn("width", F.ceil(frame / masks).cast("int"))
        .withColumn("start", F.explode(F.sequence(F.lit(0), frame - 1, width)))
        .withColumn(
            "signature",
            F.xxhash64(
                "block",
                frame,
                start,
                F.left("text", start),
                F.right("text", frame - start - width),
            ),
        )
    )


def _filter_candidate_texts(texts: DataFrame) -> DataFrame:
    """Keep texts that may have a near match. Four signatures per text prune most of them."""
    signatures = _build_masked_signatures(texts, [0, 1], masks=2).select(
        "signature", *texts.columns
    )
    shared_signatures = signatures.groupBy("signature").count().filter("count > 1")
    return (
        semi_join(signatures.hint("merge"), shared_signatures, ["signature"])
        .drop("signature")
        .distinct()
    )


def _find_similar_text_pairs(texts: DataFrame) -> DataFrame:
    """Return the pairs of texts in the same block with an edit distance of exactly 1."""
    left = _build_masked_signatures(texts, [0]).selectExpr(
        "signature", "block", "text AS text_a", "tiles AS tiles_a"
    )
    right = _build_masked_signatures(texts, [0, 1]).selectExpr(
        "signature", "block", "text AS text_b", "tiles AS tiles_b", "extra"
    )
    # Masking multiplies rows beyond Spark's size estimate, so neither side is safe to broadcast.
    return (
        left.join(right.hint("merge"), ["signature", "block"])
        .filter("(extra = 1 OR text_a < text_b) AND levenshtein(text_a, text_b, 1) = 1")
        .drop("signature", "extra")
        .distinct()
    )


def _expand_to_id_pairs(matches: DataFrame, id_texts: DataFrame) -> DataFrame:
    """Expand text matches to id pairs, one pair of bounded hash buckets (tiles) at a time.

    A text shared by many ids produces many pairs. Tiling spreads them across tasks to avoid skew.
    """
    sides = [matches.select("block", f"text_{s}", f"tiles_{s}") for s in "ab"]
    matched_texts = sides[0].union(sides[1]).toDF("block", "text", "tiles").distinct()
    tiles = (
        lookup_join(id_texts, matched_texts, ["block", "text"], "inner")
        .groupBy("block", "text", F.pmod(F.xxhash64("id"), F.col("tiles")))
        .agg(F.collect_list("id"))
    )
    for side in "ab":
        join_keys = ["block", f"text_{side}", f"tile_{side}"]
        tile_index = F.explode(F.sequence(F.lit(0), F.col(f"tiles_{side}") - 1))
        matches = matches.withColumn(f"tile_{side}", tile_index)
        matches = lookup_join(matches, tiles.toDF(*join_keys, f"ids_{side}"), join_keys)
    # Tile pairs are small until exploded, so the partition count must not depend on their size.
    num_partitions = matches.sparkSession.sparkContext.defaultParallelism
    distance = (F.col("text_a") != F.col("text_b")).cast("long").alias("distance")
    return (
        matches.select("ids_a", "ids_b", distance)
        .repartition(num_partitions)
        .select(F.explode("ids_a").alias("a"), "ids_b", "distance")
        .select("a", F.explode("ids_b").alias("b"), "distance")
        .filter("a < b OR (a > b AND distance = 1)")
        .groupBy(F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"))
        .agg(F.min("distance").alias("distance"))
    )
