"""Per-group scaling, outlier clipping and power transforms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.functions.numbers import min_max_normalise, shift_to_positive
from fieldaudit.operators import groups, staging
from fieldaudit.operators.histogram import Histogram, order_statistic, with_quantiles

# The Box-Cox lambda is searched from -5 to 5, on grids of 41 candidates with these step sizes.
_MAX_LAMBDA = 5.0
_LAMBDA_STEPS = (1 / 4, 1 / 64, 1 / 1024)
_LAMBDAS_PER_SIDE = 20


def with_scales(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Add the columns ``standardized`` (z-score), ``rescaled`` (0-100), ``l1_share`` and ``log_value``.

    A zero denominator gives 0, and the logarithm is null for values of 0 or less.
    """
    value_col = F.col(value)
    statistics = {
        "_low": F.min(value_col),
        "_high": F.max(value_col),
        "_mean": F.avg(value_col),
        "_deviation": F.stddev_pop(value_col),
        "_mass": F.sum(F.abs(value_col)),
    }
    scaled_columns = {
        "standardized": _divide_or_zero(
            value_col - F.col("_mean"), F.col("_deviation")
        ),
        "rescaled": min_max_normalise(value_col, F.col("_low"), F.col("_high")) * 100,
        "l1_share": _divide_or_zero(value_col, F.col("_mass")),
        "log_value": F.log(value_col),
    }
    return (
        groups.with_aggregates(df, by, **statistics)
        .withColumns(scaled_columns)
        .drop(*statistics)
    )


def rescale(
    df: DataFrame, value: str, by: Sequence[str], output_col: str, top: float = 100
) -> DataFrame:
    """Add the value min-max scaled within its group to the range from 0 to ``top``."""
    with_bounds = groups.with_aggregates(df, by, _low=F.min(value), _high=F.max(value))
    normalised = min_max_normalise(F.col(value), F.col("_low"), F.col("_high"))
    return with_bounds.withColumn(output_col, normalised * top).drop("_low", "_high")


def cap_at_quantile(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    output_col: str,
    quantile: float = 0.95,
) -> DataFrame:
    """Add the value capped at its group's interpolated quantile."""
    capped = F.when(F.col(value) > F.col("_cap"), F.col("_cap")).otherwise(F.col(value))
    return (
        with_quantiles(df, value, by, _cap=quantile)
        .withColumn(output_col, capped)
        .drop("_cap")
    )


def winsorize_adaptive(
    df: DataFrame, value: str, by: Sequence[str], percent: int = 5
) -> DataFrame:
    """Add the value ``winsorized`` at both tails, and the ``limit_percent`` that was applied.

    The limit is reduced by one percentage point at a time while clipping would leave a single distinct value.
    """

    def clip_bounds(limit: int) -> Column:
        tail_count = F.expr(f"total * {limit} div 100")
        return F.struct(
            F.lit(limit).alias("limit_percent"),
            order_statistic(tail_count).alias("_low"),
            order_statistic(F.col("total") - 1 - tail_count).alias("_high"),
        )

    candidates = Histogram.of(df, value, by).summary(
        _tries=F.array(*(clip_bounds(limit) for limit in range(percent, -1, -1)))
    )
    valid_bounds = F.filter(
        "_tries", lambda b: (b["_low"] < b["_high"]) | (b["limit_percent"] == 0)
    )
    bounds = candidates.select(*by, F.inline(F.slice(valid_bounds, 1, 1)))
    clipped = F.when(
        F.col(value).isNotNull(), F.greatest("_low", F.least(value, "_high"))
    )
    return (
        staging.attach(df, bounds, by)
        .withColumn("winsorized", clipped)
        .drop("_low", "_high")
    )


def box_cox(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Add the value ``shifted`` above 0, its group's ``fitted_lambda`` and the Box-Cox ``transformed`` value.

    ``transformed`` is standardised; a constant group has no lambda and keeps its values. The
    log-likelihood is concave in lambda, so each pass over the distinct values searches a finer grid
    around the best lambda so far.
    """
    counts = (
        df.dropna(subset=value)
        .groupBy(*by, value)
        .agg(F.count(F.lit(1)).alias("_weight"))
    )
    counts = staging.checkpoint(counts)
    ranges = counts.groupBy(*by).agg(
        F.min(value).alias("_low"), F.max(value).alias("_high")
    )
    ranges = staging.prepare_lookup(ranges)

    def to_positive(column: str) -> Column:
        return shift_to_positive(F.col(column), F.col("_low"))

    log_columns = {
        "_above_low": F.log(to_positive(value)) - F.log(to_positive("_low")),
        "_below_high": F.log(to_positive(value)) - F.log(to_positive("_high")),
    }
    bins = counts.join(ranges, list(by)).withColumns(log_columns)
    fits = ranges.select(*by, F.lit(0.0).alias("fitted_lambda"))
    for step in _LAMBDA_STEPS:
        fits = staging.prepare_lookup(
            _refine_lambda(bins.join(fits, list(by)), by, step)
        )

    standardized = (_scaled_box_cox(F.col("fitted_lambda")) - F.col("_mean")) / F.col(
        "_deviation"
    )
    return (
        df.join(ranges, list(by), "left")
        .join(fits, list(by), "left")
        .withColumns({"shifted": to_positive(value), **log_columns})
        .withColumn("transformed", F.coalesce(standardized, F.col(value)))
        .drop("_low", "_high", "_mean", "_deviation", *log_columns)
    )


def _refine_lambda(bins: DataFrame, by: Sequence[str], step: float) -> DataFrame:
    """Return the maximum-likelihood lambda near ``fitted_lambda``, with the resulting mean and standard deviation."""

    def weighted_mean(column: Column) -> Column:
        return F.sum(column * F.col("_weight")) / F.sum("_weight")

    lmbda = F.col("fitted_lambda")
    transformed = F.col("_powered")
    candidates = (
        bins.withColumn(
            "_try",
            F.explode(F.sequence(F.lit(-_LAMBDAS_PER_SIDE), F.lit(_LAMBDAS_PER_SIDE))),
        )
        .withColumn("fitted_lambda", lmbda + F.col("_try") * step)
        .where(F.abs(lmbda) <= _MAX_LAMBDA)
        .withColumn("_powered", _scaled_box_cox(lmbda))
        .groupBy(*by, "fitted_lambda")
        .agg(
            weighted_mean(_relative_log(lmbda)).alias("_mean_log"),
            weighted_mean(transformed).alias("_mean"),
            (
                weighted_mean(transformed * transformed)
                - weighted_mean(transformed) * weighted_mean(transformed)
            ).alias("_variance"),
        )
        .where(F.col("_variance") > 0)
    )
    log_likelihood = lmbda * F.col("_mean_log") - F.log("_variance") / 2
    fit = F.struct("fitted_lambda", "_mean", F.sqrt("_variance").alias("_deviation"))
    best_fits = candidates.groupBy(*by).agg(
        F.max_by(fit, F.struct(log_likelihood, lmbda)).alias("_fit")
    )
    return best_fits.select(*by, "_fit.*")


def _relative_log(lmbda: Column) -> Column:
    """Return the logarithm relative to the group's maximum or minimum, whichever avoids overflow for this lambda."""
    return F.when(lmbda > 0, F.col("_below_high")).otherwise(F.col("_above_low"))


def _scaled_box_cox(lmbda: Column) -> Column:
    """Return the Box-Cox transform, up to a positive factor and an offset that standardising removes."""
    log_value = _relative_log(lmbda)
    return F.when(lmbda == 0, log_value).otherwise(F.expm1(lmbda * log_value) / lmbda)


def _divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.when(denominator != 0, numerator / denominator).when(
        numerator.isNotNull(), 0.0
    )
