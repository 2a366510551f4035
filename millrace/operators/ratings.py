"""Ratings from score margins, adjusted for the strength of the opponents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from millrace.errors import ConvergenceError
from millrace.operators.cleaning import tag_rows, union_by_name
from millrace.operators.joins import lookup_join
from millrace.storage.scratch import reliable_checkpoint, materialize

_MAX_ITERATIONS = 1_000


def compute_margin_ratings(
    results: DataFrame,
    by: Sequence[str],
    competitor: str,
    opponent: str,
    margin: str,
    prior_games: float,
    tolerance: float = 1e-7,
) -> DataFrame:
    """Return each competitor's ``games``, total ``margin`` and ``rating`` (0 is average).

    ``results`` must contain two rows per game, one for each side. Within each ``by`` group, the
    ratings solve::

        rating * (games + prior_games) = margin + the sum of the opponent's rating over the games

    This regularizes the ratings by adding ``prior_games`` draws against an average opponent.
    Each rating is within ``tolerance`` of the exact solution.
    """
    node_keys = [*by, competitor]
    matchups = materialize(
        results.groupBy(*node_keys, opponent).agg(
            F.count("*").alias("games"), F.sum(margin).alias(margin)
        )
    )
    totals = matchups.groupBy(*node_keys).agg(
        *[F.sum(c).alias(c) for c in ("games", margin)]
    )
    equations = totals.select(
        F.struct(*node_keys).alias("node"),
        (F.col("games") + float(prior_games)).alias("diagonal"),
        F.col(margin).cast("double").alias("residual"),
    )
    edges = matchups.select(
        F.struct(*node_keys).alias("node"),
        F.struct(*by, F.col(opponent).alias(competitor)).alias("neighbour"),
        F.col("games").alias("weight"),
    )
    # The matrix is diagonally dominant by prior_games, so each rating's error is bounded by the
    # maximum absolute residual divided by prior_games.
    solution = _solve_conjugate_gradient(equations, edges, tolerance * prior_games)
    return lookup_join(
        totals, solution.select("node.*", F.col("x").alias("rating")), node_keys
    )


def _solve_conjugate_gradient(
    equations: DataFrame, edges: DataFrame, tolerance: float
) -> DataFrame:
    """Solve ``(diagonal - weights) x = residual`` until all residuals are within ``tolerance``.

    Uses the Chronopoulos and Gear (1989) variant with a Jacobi (diagonal) preconditioner. Each
    iteration needs one matrix-vector product and three reductions, so it runs as a single pass
    with one join and one aggregation. Vectors stay distributed; only scalars reach the driver.
    """
    residual = F.col("residual")
    preconditioned = F.col("residual") / F.col("diagonal")
    state = tag_rows(equations, x=0.0, direction=0.0, direction_image=0.0)
    alpha, prev_rho = 1.0, float("inf")
    for _ in range(_MAX_ITERATIONS):
        metrics = Observation()
        state = reliable_checkpoint(
            _with_matrix_vector_product(state, edges).observe(
                metrics,
                F.sum(residual * preconditioned).alias("energy"),
                F.sum(F.col("guess_image") * preconditioned).alias("curvature"),
                F.coalesce(F.max(F.abs(residual)), F.lit(0.0)).alias("largest"),
            )
        )
        if metrics.get["largest"] <= tolerance:
            return state
        rho = metrics.get["energy"]
        beta = rho / prev_rho
        alpha = rho / (metrics.get["curvature"] - beta * rho / alpha)
        prev_rho = rho
        direction = preconditioned + F.col("direction") * beta
        direction_image = F.col("guess_image") + F.col("direction_image") * beta
        state = state.select(
            "node",
            "diagonal",
            (residual - direction_image * alpha).alias("residual"),
            (F.col("x") + direction * alpha).alias("x"),
            direction.alias("direction"),
            direction_image.alias("direction_image"),
        )
    raise ConvergenceError(f"ratings were still moving after {_MAX_ITERATIONS} steps")


def _with_matrix_vector_product(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``guess_image``, the product of the matrix and the vector ``residual / diagonal``."""
    vector = state.selectExpr("node AS neighbour", "residual / diagonal AS guess")
    contributions = lookup_join(edges, vector, ["neighbour"]).selectExpr(
        "node", "weight * guess AS pull"
    )
    state_aggs = [
        F.max(column).alias(column) for column in state.columns if column != "node"
    ]
    product = F.max("residual") - F.sum("pull")
    return (
        union_by_name([state, contributions])
        .groupBy("node")
        .agg(*state_aggs, product.alias("guess_image"))
    )
