"""Probabilistic record linkage (Fellegi and Sunter, 1969) without generating record pairs.

Two records have no, partial or exact agreement on each field, and the levels across all fields
form their agreement pattern. Agreement means equality of a derived key, so the pairs that meet or
exceed a pattern are exactly those sharing its composite key. Group sizes therefore give counts over
all pairs in the table, with no blocking or missed candidates. The model is fitted on these counts.

Agreement on a value is down-weighted by the number of distinct entities that share it, estimated
from how much its records differ in the other fields. A form's default value thus carries almost no
weight, while the email of one person with thousands of accounts weighs as much as any other.
"""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce
from math import prod

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.errors import ConvergenceError
from millrace.functions import evaluate_once
from millrace.operators.graph import connected_components
from millrace.operators.joins import join_one_to_one, lookup_join, with_group_aggregates
from millrace.operators.ordered import Groups
from millrace.sources.literals import literal_table
from millrace.storage.scratch import materialize

log = logging.getLogger(__name__)

_AGREEMENT_LEVELS = ("none", "partial", "exact")
_PARTIAL, _EXACT = 1, 2

# Prior for true matches, as pseudocounts of pairs at each agreement level.
_PRIOR_PSEUDOCOUNTS = np.array([1.0, 1.0, 8.0])
_EM_TOLERANCE = 1e-9
_MAX_EM_ITERATIONS = 100_000

# Fraction of exact agreements on an identifying field that is attributed to chance.
_CHANCE_AGREEMENT_RATE = 0.002


def link_records(
    records: DataFrame,
    id_column: str,
    fields: Mapping[str, tuple[Column, Column]],
    threshold: float,
    identifying: Collection[str] = (),
) -> DataFrame:
    """Return one row per id with its cluster and the probability and evidence of its best match.

    ``fields`` maps each field to its partial and exact keys; nulls never match. Ids are linked when
    their match probability is at least ``threshold``, and clusters are the connected components.
    ``identifying`` lists fields, such as email, that different people rarely share.
    """
    field_names = list(fields)
    level_cols, other_entity_cols = (
        [f"{name}_{suffix}" for name in field_names]
        for suffix in ("level", "strangers")
    )
    id_profiles = materialize(_build_record_profiles(records, id_column, fields))
    # Ids that share a profile count as a single pair, regardless of how many there are.
    profiles = id_profiles.groupBy("profile", "keys").agg(
        F.least(F.count("*"), F.lit(2)).alias("size"),
        F.min("id").alias("first"),
        F.max("id").alias("last"),
    )
    profiles = materialize(profiles)
    signatures = _build_blocking_signatures(
        materialize(_find_shared_keys(profiles, field_names)), field_names
    )
    groups = signatures.groupBy(
        "signature", *level_cols, *other_entity_cols, "weight"
    ).agg(
        F.sum("size").alias("size"),
        F.min("first").alias("hub"),
        F.max("last").alias("last"),
    )
    groups = materialize(groups.filter("size > 1"))

    pair_counts = _count_pairs_per_pattern(groups, level_cols)
    odds, u_probs = _estimate_match_odds(
        pair_counts, [field_names.index(name) for name in identifying]
    )
    # Safe to broadcast: there is one row per agreement pattern, regardless of data size.
    pattern_odds = F.broadcast(
        _build_pattern_odds_table(records.sparkSession, field_names, odds)
    )
    probability = _match_probability(field_names, u_probs, profiles.count()).alias(
        "match_probability"
    )
    match_score = F.struct(
        probability, sum(map(F.col, level_cols)).alias("agreement"), "evidence"
    )
    scored_groups = groups.filter("hub < last").join(pattern_odds, level_cols)
    pattern_id = sum(
        F.col(level_col) * len(_AGREEMENT_LEVELS) ** i
        for i, level_col in enumerate(level_cols)
    )
    join_keys = [pattern_id.alias("pattern"), "signature"]
    scored_groups = scored_groups.select(*join_keys, "hub", match_score.alias("merit"))
    candidates = signatures.filter(pattern_id > 0).select(*join_keys, "profile")
    matches = lookup_join(candidates, scored_groups, ["pattern", "signature"], "inner")
    matches = materialize(matches.select("profile", "hub", "merit"))

    is_link = F.col("merit.match_probability") >= threshold
    match_summary = matches.groupBy("profile").agg(
        F.max("merit").alias("merit"),
        F.collect_set(F.when(is_link, F.col("hub"))).alias("hubs"),
    )
    match_summary = materialize(
        lookup_join(id_profiles.drop("keys"), match_summary, ["profile"])
    )
    best_matches = match_summary.groupBy(F.col("id").alias(id_column)).agg(
        F.max("merit").alias("merit")
    )
    clusters = connected_components(
        best_matches, match_summary.select("id", F.explode("hubs"))
    )
    return clusters.select(
        id_column,
        "cluster_id",
        "cluster_size",
        "merit.match_probability",
        "merit.evidence",
    ).fillna({"match_probability": 0.0})


def _build_record_profiles(
    records: DataFrame, id_column: str, fields: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Return distinct rows of ``id``, all fields' ``keys``, and their hash as ``profile``."""
    keys = [
        F.struct(
            F.lit(name).alias("field"),
            _hash_key(partial, "partial"),
            _hash_key(exact, "exact"),
        )
        for name, (partial, exact) in fields.items()
    ]
    keyed_records = records.select(
        F.col(id_column).alias("id"), F.array(*keys).alias("keys")
    ).distinct()
    return keyed_records.withColumn("profile", F.xxhash64("keys"))


def _find_shared_keys(profiles: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Return one row per profile, with an array of keys per field indexed by agreement level.

    Keys unique to one record cannot match and are set to null, so a typical record has few
    signatures. Each shared key carries ``strangers``, the number of entities sharing it beyond any
    one pair, and a ``weight`` that falls below 1 as that number exceeds the mean entities per key.
    """
    field_values = [
        F.coalesce(F.col("keys")[i]["partial"], "profile")
        for i in range(len(field_names))
    ]
    fields_df = profiles.select(
        "profile",
        "size",
        *[value.alias(f"value_{i}") for i, value in enumerate(field_values)],
        F.posexplode("keys").alias("field", "of_field"),
    )
    fields_df = fields_df.withColumns(
        {level: F.col("of_field")[level] for level in ("partial", "exact")}
    )
    fields_df = fields_df.drop("of_field").dropna(subset=["partial", "exact"])
    key_stats = materialize(_estimate_entities_per_key(fields_df, len(field_names)))
    key_stats = with_group_aggregates(
        key_stats, ["field", "level"], usual=F.avg("owners")
    )
    num_other_entities = F.greatest(F.col("owners") - 2, F.lit(0))
    shared_key = _key(
        F.col("key"),
        num_other_entities,
        F.col("usual") / F.greatest("usual", num_other_entities),
    )
    key_stats = key_stats.filter("holders > 1").select(
        "field", "level", "key", shared_key.alias("shared")
    )
    profile_keys = _explode_agreement_levels(fields_df).select(
        "profile", "field", "level", "key"
    )
    profile_keys = lookup_join(
        profile_keys, key_stats, ["field", "level", "key"], "inner"
    )

    def pivot_key(field: int, level: int) -> Column:
        is_target = (F.col("field") == field) & (F.col("level") == level)
        return F.max(F.when(is_target, F.col("shared"))).alias(f"key_{field}_{level}")

    # A profile's keys come from different tasks, so map-side aggregation would only widen the rows.
    by_profile = profile_keys.repartition("profile").groupBy("profile")
    pivoted_keys = by_profile.agg(
        *[
            pivot_key(i, level)
            for i in range(len(field_names))
            for level in (_PARTIAL, _EXACT)
        ]
    )
    wildcard_key = _key(F.lit(0), F.lit(0), F.lit(1.0))
    key_arrays = [
        F.array(wildcard_key, f"key_{i}_{_PARTIAL}", f"key_{i}_{_EXACT}").alias(name)
        for i, name in enumerate(field_names)
    ]
    all_profiles = join_one_to_one(profiles, pivoted_keys, ["profile"], "left")
    return all_profiles.select("profile", "size", "first", "last", *key_arrays)


def _explode_agreement_levels(fields_df: DataFrame) -> DataFrame:
    """Explode each row into one row per agreement ``level``, with the corresponding ``key``."""
    # The exact key includes the partial key, so exact agreement always implies partial agreement.
    keys_by_level = F.create_map(
        F.lit(_PARTIAL), "partial", F.lit(_EXACT), F.xxhash64("partial", "exact")
    )
    return fields_df.select("*", F.explode(keys_by_level).alias("level", "key"))


def _estimate_entities_per_key(fields_df: DataFrame, num_fields: int) -> DataFrame:
    """Estimate the entities per key as the median distinct count of its records' other fields.

    ``count_distinct`` shuffles each row once per field and level, so it is used only for hot keys.
    The values of any other key fit in a single task.
    """

    def count_entities(
        df: DataFrame, count_distinct: Callable[[str], Column]
    ) -> DataFrame:
        distinct_counts = F.sort_array(
            F.array(*[count_distinct(f"value_{i}") for i in range(num_fields)])
        )
        num_entities = distinct_counts[num_fields // 2].cast("long").alias("owners")
        by_key = _explode_agreement_levels(df).groupBy(
            "field", "partial", "level", "key"
        )
        return by_key.agg(F.sum("size").alias("holders"), num_entities).drop("partial")

    groups = Groups.of(fields_df, ["field", "partial"])
    key_stats = count_entities(
        groups.ordinary, lambda column: F.size(F.collect_set(column))
    )
    return (
        key_stats
        if groups.hot is None
        else key_stats.union(count_entities(groups.hot, F.count_distinct))
    )


def _key(value: Column, num_other_entities: Column, weight: Column) -> Column:
    return F.struct(
        value.alias("value"),
        num_other_entities.alias("strangers"),
        weight.alias("weight"),
    )


def _hash_key(key: Column, name: str) -> Column:
    return evaluate_once(key, lambda x: F.when(x.isNotNull(), F.xxhash64(x))).alias(
        name
    )


def _build_blocking_signatures(
    shared_keys: DataFrame, field_names: Sequence[str]
) -> DataFrame:
    """Return one row per profile and agreement pattern that it could satisfy.

    ``signature`` is a hash of the pattern's composite key, and ``weight`` is the product of its key
    weights. The output is large, so only these and the ``strangers`` counts are kept from the keys.
    """
    for name in field_names:
        exploded_keys = F.posexplode(name).alias(f"{name}_level", f"{name}_key")
        shared_keys = shared_keys.select("*", exploded_keys).dropna(
            subset=[f"{name}_key"]
        )
    keys = {name: F.col(f"{name}_key") for name in field_names}
    return shared_keys.select(
        "profile",
        "size",
        "first",
        "last",
        F.xxhash64(*[key["value"] for key in keys.values()]).alias("signature"),
        prod(key["weight"] for key in keys.values()).alias("weight"),
        *[f"{name}_level" for name in field_names],
        *[key["strangers"].alias(f"{name}_strangers") for name, key in keys.items()],
    )


def _count_pairs_per_pattern(
    groups: DataFrame, level_cols: Sequence[str]
) -> np.ndarray:
    """Count the record pairs with exactly each agreement pattern, using one array axis per field.

    Records are weighted by their key weights so that frequent values do not dominate the counts.
    """
    size = F.col("size").cast("double")
    weight = F.col("weight")
    weighted_pairs = (size * (size - 1) / 2 * weight**2).cast("decimal(32,6)")
    pair_counts = np.zeros([len(_AGREEMENT_LEVELS)] * len(level_cols), dtype=object)
    for *pattern, count in (
        groups.groupBy(*level_cols).agg(F.sum(weighted_pairs)).collect()
    ):
        pair_counts[tuple(pattern)] = count
    # Counts are cumulative (at or above a level); differencing gives the count at each level.
    for axis in range(pair_counts.ndim):
        pair_counts = -np.diff(pair_counts, axis=axis, append=0)
    return pair_counts.astype(float).clip(min=0)


def _estimate_match_odds(
    pair_counts: np.ndarray, identifying_axes: Sequence[int]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Estimate each pattern's match odds and the u-probabilities (non-match agreement rates).

    Nearly all pairs are non-matches, so u-probabilities are estimated from all pairs. Expectation
    maximisation fits the match rate and the m-probabilities (agreement rates among matches).
    """
    total_pairs = pair_counts.sum()
    u_probs = _agreement_rates(pair_counts, prior=0.5)
    if total_pairs == 0:
        return pair_counts, u_probs
    for axis in identifying_axes:
        u_probs[axis][_EXACT] *= _CHANCE_AGREEMENT_RATE
    non_match_likelihood = reduce(np.multiply.outer, u_probs)

    # Initialise assuming matches scale with the record count, i.e. the square root of the pairs.
    match_counts = np.zeros(pair_counts.shape)
    match_rate = 0.1 / np.sqrt(total_pairs)
    for _ in range(_MAX_EM_ITERATIONS):
        match_likelihood = reduce(
            np.multiply.outer, _agreement_rates(match_counts, _PRIOR_PSEUDOCOUNTS)
        )
        odds = match_rate * match_likelihood / ((1 - match_rate) * non_match_likelihood)
        prev_counts = match_counts
        match_counts = pair_counts * odds / (1 + odds)
        match_rate = match_counts.sum() / (total_pairs + 1)
        if np.abs(match_counts - prev_counts).sum() <= _EM_TOLERANCE * max(
            match_counts.sum(), 1
        ):
            break
    else:
        raise ConvergenceError(
            f"the linkage model was still changing after {_MAX_EM_ITERATIONS} steps"
        )
    log.info(
        "about %.0f of %.0f pairs of records are one person",
        match_counts.sum(),
        total_pairs,
    )
    # Groups also contain pairs with higher agreement, so cap odds at those of all higher patterns.
    for axis in range(pair_counts.ndim):
        odds = np.flip(np.minimum.accumulate(np.flip(odds, axis), axis), axis)
    return odds, u_probs


def _match_probability(
    field_names: Sequence[str], u_probs: Sequence[np.ndarray], num_profiles: int
) -> Column:
    """Compute a group's match probability from its pattern ``odds``, discounting common values."""
    odds = F.col("odds")
    for name, rates in zip(field_names, u_probs):
        u_prob = F.lit(rates.tolist())[F.col(f"{name}_level")]
        odds *= u_prob / F.greatest(
            u_prob, F.col(f"{name}_strangers") / max(num_profiles, 1)
        )
    return F.round(odds / (1 + odds), 6)


def _agreement_rates(
    pair_counts: np.ndarray, prior: np.ndarray | float
) -> list[np.ndarray]:
    """Return each field's fraction of pairs at each agreement level, smoothed by ``prior``."""
    by_field = (
        np.moveaxis(pair_counts, axis, 0).reshape(len(_AGREEMENT_LEVELS), -1)
        for axis in range(pair_counts.ndim)
    )
    counts = [field.sum(axis=1) + prior for field in by_field]
    return [count / count.sum() for count in counts]


def _build_pattern_odds_table(
    spark: SparkSession, field_names: Sequence[str], odds: np.ndarray
) -> DataFrame:
    """Build a lookup table of ``odds`` and ``evidence`` text for patterns with any agreement."""
    rows = []
    for pattern, value in np.ndenumerate(odds):
        evidence = [
            f"{name}:{_AGREEMENT_LEVELS[level]}"
            for name, level in zip(field_names, pattern)
            if level
        ]
        if evidence:
            rows.append((*pattern, float(value), ",".join(evidence)))
    level_schema = ", ".join(f"{name}_level int" for name in field_names)
    return literal_table(spark, rows, f"{level_schema}, odds double, evidence string")
