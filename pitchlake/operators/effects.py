"""Additive effects of two factors, such as batter and pitcher, estimated by backfitting."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pitchlake.operators.joins import join_summary
from pitchlake.operators.staging import materialize

# Each iteration adds four stages to the query plan, which is fully replanned after every stage.
_CHECKPOINT_INTERVAL = 5


@dataclass(frozen=True)
class Factor:
    """A factor's key columns, with ``prior`` pseudo-observations shrinking its effects towards 0."""

    keys: tuple[str, ...]
    prior: int = 0


def fit_effects(
    cell_stats: DataFrame,
    first: Factor,
    second: Factor,
    num_iterations: int,
    baseline: float = 0.0,
) -> tuple[DataFrame, DataFrame]:
    """Fit both factors and return ``observations``, raw ``mean`` and ``effect`` for their levels.

    ``cell_stats`` holds the sufficient statistics: the number of ``observations`` and their
    ``total`` per pair of levels. It is read in every iteration, so it should be materialized.
    An observation is modelled as ``baseline`` plus two effects, initialized to 0. Each iteration
    refits the first factor to the residuals of the second, and then vice versa.
    """
    if num_iterations < 1:
        raise ValueError("passes must be at least 1")

    def refit_factor(
        factor: Factor, other: Factor, other_fit: DataFrame | None
    ) -> DataFrame:
        df, expected = cell_stats, lit(baseline)
        if other_fit is not None:
            df = join_summary(
                cell_stats, other_fit.select(*other.keys, "effect"), other.keys
            )
            expected += col("effect")
        residual_sum = F.sum(col("total") - col("observations") * expected)
        return df.groupBy(*factor.keys).agg(
            F.sum("observations").alias("observations"),
            (F.sum("total") / F.sum("observations")).alias("mean"),
            (residual_sum / (F.sum("observations") + factor.prior)).alias("effect"),
        )

    second_fit = None
    for iteration in range(num_iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            second_fit = materialize(second_fit)
        first_fit = refit_factor(first, second, second_fit)
        second_fit = refit_factor(second, first, first_fit)
    return first_fit, second_fit
