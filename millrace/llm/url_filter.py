"""Allow or block pages using URL rules and link-based host reputation.

Rules decide the URLs they match, and the hosts of those URLs become seeds in the host link graph.
Trust propagates from allowed seeds along the links, as personalised PageRank (Gyöngyi et al.,
"Combating Web Spam with TrustRank", 2004). Distrust propagates backwards from blocked seeds to the
hosts that link to them (Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", 2006).
A page that matches no rule gets the verdict of its host. Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from millrace.operators.joins import lookup_join
from millrace.storage.scratch import IterationState, materialize

ALLOW, BLOCK = "allow", "block"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"

# Captures the host of an anchor's absolute or scheme-relative href.
_HREF_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'<>\s]+)"""
)


@dataclass(frozen=True)
class PropagationConfig:
    """Reputation propagation settings and the thresholds for blocking a host.

    A host retains ``1 - damping`` of the weight it receives and propagates the rest, until the
    residual is at most ``tolerance`` of each seed's weight. A host is blocked if its distrust is at
    least ``min_distrust`` and more than ``distrust_ratio`` times its trust. For scale: a host whose
    pages are all blocked by rules starts with a distrust of ``1 - damping``.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    min_distrust: float = 0.01
    distrust_ratio: float = 2.0

    def __post_init__(self):
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "damping must be from 0 to below 1, and tolerance positive"
            )


def classify_pages(
    pages: DataFrame,
    rules: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` to ``pages``.

    ``pages`` has ``url`` and ``html``; ``rules`` has ``host``, ``path`` and a ``verdict`` of
    ``allow`` or ``block``. A rule matches by path prefix on its host and all subdomains. The
    longest rule takes precedence; ties go to a block rule, then to the longer host.

    A null URL, or one without ``://``, gets an empty host and path and is allowed. Null or empty
    HTML has no links, and long HTML is not truncated. All rows, including duplicates, and all
    columns are preserved; existing columns with the added names are replaced. Empty input
    produces empty output.
    """
    linked_hosts = F.regexp_extract_all(
        F.col("html").cast("string"), F.lit(_HREF_HOST_PATTERN)
    )
    crawl = pages.select(
        *_parse_host_and_path(), F.array_distinct(linked_hosts).alias("targets")
    )
    crawl = materialize(crawl.filter("host != ''"))
    host_rules = materialize(
        _match_rules_to_hosts(crawl.select("host").distinct(), rules)
    )

    page_rules = _with_best_rule(crawl.drop("targets"), host_rules)
    shares = [
        F.avg(F.col("rule.verdict").eqNullSafe(v).cast("int")) for v in (ALLOW, BLOCK)
    ]
    seeds = page_rules.groupBy("host").agg(*shares).toDF("host", "trust", "distrust")
    links = crawl.select(
        F.col("host").alias("source"), F.explode("targets").alias("target")
    )
    reputation = propagate_reputation(
        links.withColumn("target", _ascii_lower("target")), seeds, propagation
    )

    added_columns = ["host", "path", "rule", "verdict", "trust", "distrust"]
    rows = pages.drop(*added_columns).select(
        F.struct("*").alias("page"), *_parse_host_and_path()
    )
    rows = _with_best_rule(rows, reputation.join(host_rules, "host", "full"))
    rows = rows.fillna(0.0, ["trust", "distrust"])
    distrust = F.col("distrust")
    is_distrusted = (distrust >= propagation.min_distrust) & (
        distrust > propagation.distrust_ratio * F.col("trust")
    )
    verdict = F.coalesce("rule.verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW))
    classified = rows.withColumns({"verdict": verdict, "rule": F.col("rule.name")})
    return classified.select("page.*", *added_columns)


def propagate_reputation(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` that is a seed or reachable from one.

    ``links`` has ``source`` and ``target``; duplicate links and self-loops are ignored. ``seeds``
    has the same columns as the result. Dangling hosts propagate nothing. The residual weight
    decays by ``damping`` in each iteration, so convergence is guaranteed. The tolerance applies
    per seed, so a host's result never depends on unrelated parts of the graph.
    """
    transitions = materialize(_build_transitions(links))
    checkpoints = IterationState(links.sparkSession)
    damping = propagation.damping
    initial = seeds.unpivot("host", ["trust", "distrust"], "kind", "total").filter(
        "total > 0"
    )
    state, residual = _checkpoint_iteration(
        checkpoints, initial.withColumn("moving", F.col("total"))
    )
    max_residual_fraction = 1.0
    while residual > 0 and max_residual_fraction > propagation.tolerance:
        max_residual_fraction *= damping
        active_edges = lookup_join(
            transitions, state.filter("moving > 0"), ["kind", "host"], "inner"
        )
        weight = F.col("moving") * F.col("share") * damping
        contribs = active_edges.select(
            F.col("next").alias("host"), "kind", weight.alias("total")
        )
        contribs = contribs.withColumn("moving", F.col("total"))
        grouped = (
            state.withColumn("moving", F.lit(0.0))
            .unionByName(contribs)
            .groupBy("host", "kind")
        )
        sums = [F.sum(name).alias(name) for name in ("total", "moving")]
        state, residual = _checkpoint_iteration(checkpoints, grouped.agg(*sums))
    score = F.round(F.sum("total") * (1 - damping), 12)
    return (
        state.groupBy("host")
        .pivot("kind", ["trust", "distrust"])
        .agg(score)
        .fillna(0.0)
    )


def _checkpoint_iteration(
    checkpoints: IterationState, state: DataFrame
) -> tuple[DataFrame, float]:
    """Checkpoint one iteration and return the stored state with its total residual weight."""
    observation = Observation()
    stored = checkpoints.store(
        state.observe(observation, F.sum("moving").alias("weight"))
    )
    return stored, observation.get["weight"] or 0.0


def _build_transitions(links: DataFrame) -> DataFrame:
    """Compute the transition probability (``share``) from ``host`` to ``next``, per ``kind``."""
    links = links.select("source", "target").filter("source != target").distinct()
    edges = links.selectExpr(
        "stack(2, 'trust', source, target, 'distrust', target, source) AS (kind, host, next)"
    )
    shares = edges.groupBy("kind", "host").agg((1 / F.count("*")).alias("share"))
    return lookup_join(edges, shares, ["kind", "host"], "inner")


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def _parse_host_and_path() -> tuple[Column, Column]:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2))
    return _ascii_lower(host).alias("host"), path.alias("path")


def _match_rules_to_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect each host's matching ``rules`` in priority order by joining on domain suffixes."""
    rules = rules.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
        _ascii_lower("host").alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "verdict",
    )
    name = F.concat("domain", "prefix")
    rule = F.struct(
        F.length(name), "verdict", F.length("domain"), "prefix", name.alias("name")
    )
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.array(
        *[F.substring_index("host", ".", -depth) for depth in range(1, max_depth + 1)]
    )
    candidates = hosts.withColumn("domain", F.explode(F.array_distinct(domains)))
    matches = lookup_join(
        candidates, rules.select("domain", rule.alias("rule")), ["domain"], "inner"
    )
    return matches.groupBy("host").agg(
        F.sort_array(F.collect_set("rule"), False).alias("rules")
    )


def _with_best_rule(urls: DataFrame, hosts: DataFrame) -> DataFrame:
    """Join ``hosts`` and replace its ``rules`` with the highest-priority matching ``rule``."""
    matches = F.filter("rules", lambda rule: F.col("path").startswith(rule["prefix"]))
    return (
        lookup_join(urls, hosts, ["host"])
        .withColumn("rule", F.get(matches, 0))
        .drop("rules")
    )
