"""Generalised linear models whose predictions are plain column expressions."""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.measures import zero_if_null
from millrace.operators.joins import with_group_aggregates
from millrace.storage.scratch import materialize

_INVERSE_LINKS = {
    "gaussian": lambda score: score,
    "binomial": lambda score: 1 / (1 + F.exp(-score)),
}


def _round_for_determinism(number: float) -> float:
    """Round off the trailing digits, which depend on the summation order across tasks."""
    return float(f"{number:.9g}")


def standardize_columns(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Return expressions that scale each non-constant column to mean 0 and variance 1 in ``df``."""
    stat_exprs = [
        F.struct(F.avg(c), F.stddev_pop(c), F.min(c) < F.max(c)) for c in columns
    ]
    [stats] = df.agg(*stat_exprs).collect()
    return {
        column: (F.col(column) - _round_for_determinism(mean))
        / _round_for_determinism(stddev)
        for column, (mean, stddev, has_variance) in zip(columns, stats)
        if has_variance and stddev > 0
    }


def fit_linear_model(
    df: DataFrame,
    features: Sequence[str],
    label_col: str,
    family: str,
    fallback: float | Column,
) -> Column:
    """Fit a model on rows with a non-null ``label_col`` and return its prediction expression.

    ``family`` is ``gaussian`` for continuous values or ``binomial`` for probabilities. Features must
    be non-null. A small ridge penalty keeps tiny or separable datasets solvable. The prediction is
    ``fallback`` without training rows, or the mean label if the label or all features are constant.
    """
    train_df = df.select(*features, F.col(label_col).cast("double").alias("label"))
    train_df = materialize(train_df.dropna())
    label_stats = train_df.selectExpr(
        "count(*)", "avg(label)", "min(label) < max(label)"
    )
    [(count, mean, has_variance)] = label_stats.collect()
    if count == 0:
        return F.lit(fallback)
    scaled_cols = standardize_columns(train_df, features) if has_variance else {}
    if not scaled_cols:
        return F.lit(_round_for_determinism(mean))
    regression = GeneralizedLinearRegression(
        family=family, regParam=1 / count, tol=1e-5
    )
    model = regression.fit(assemble_features(train_df, scaled_cols))
    terms = [
        value * _round_for_determinism(weight)
        for value, weight in zip(scaled_cols.values(), model.coefficients)
    ]
    return _INVERSE_LINKS[family](
        sum(terms, F.lit(_round_for_determinism(model.intercept)))
    )


def assemble_features(df: DataFrame, input_cols: Mapping[str, Column]) -> DataFrame:
    """Assemble ``input_cols`` into the ``features`` vector column that MLlib expects."""
    assembler = VectorAssembler(inputCols=list(input_cols), outputCol="features")
    return assembler.transform(df.withColumns(dict(input_cols)))


def with_target_encoding(
    df: DataFrame,
    category_col: str,
    label_col: str,
    output_col: str,
    smoothing: int = 20,
) -> DataFrame:
    """Add a leave-one-out target encoding: the category's mean label minus the global mean.

    This replaces one-hot encoding, as category cardinality is unbounded. Rows with a null label
    are encoded but do not contribute. Each row's own label is excluded, and ``smoothing`` is the
    row pseudocount that shrinks rare categories toward 0.
    """
    df = with_group_aggregates(df, [], _overall=F.avg(label_col))
    residual = F.col(label_col) - F.col("_overall")
    df = with_group_aggregates(
        df, [category_col], _excess=F.sum(residual), _known=F.count(residual)
    )
    other_count = F.col("_known") - residual.isNotNull().cast("int")
    encoding = zero_if_null(
        (F.col("_excess") - zero_if_null(residual)) / (other_count + smoothing)
    )
    return df.withColumn(output_col, F.round(encoding, 8)).drop(
        "_overall", "_excess", "_known"
    )
