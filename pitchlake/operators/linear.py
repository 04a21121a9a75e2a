"""Batch solver for sparse, symmetric, diagonally dominant linear systems."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from pitchlake.operators.staging import checkpoint, collect_distinct_values

# Maximum number of unknowns solved directly in a single task (an 8 MB dense matrix).
DENSE_LIMIT = 1000

_TOLERANCE = 1e-10
_UNKNOWN_KEY = ["system", "unknown"]


def solve_systems(terms: DataFrame, dense_limit: int = DENSE_LIMIT) -> DataFrame:
    """Solve each ``system`` (numeric ID) and return the ``value`` of each ``unknown`` (string).

    There is one equation per unknown. A row of ``terms`` adds ``coefficient`` times the value of
    ``other`` to the left-hand side of the equation for ``unknown``, and ``constant`` to its
    right-hand side. Systems with more than ``dense_limit`` unknowns use a distributed conjugate
    gradient solver.
    """
    terms = checkpoint(
        terms.groupBy(*_UNKNOWN_KEY, "other").agg(
            *(
                F.sum(name).cast("double").alias(name)
                for name in ("coefficient", "constant")
            )
        )
    )
    system_sizes = terms.where(col("unknown") == col("other")).groupBy("system").count()
    large_ids = collect_distinct_values(
        system_sizes.where(col("count") > dense_limit), "system"
    )
    is_large = col("system").isin(large_ids)
    solutions = _solve_dense(terms.where(~is_large))
    return (
        solutions.union(_solve_conjugate_gradient(terms.where(is_large)))
        if large_ids
        else solutions
    )


def _solve_dense(terms: DataFrame) -> DataFrame:
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        row_indices, unknowns = pd.factorize(pdf["unknown"], sort=True)
        matrix = np.zeros((len(unknowns), len(unknowns)))
        matrix[row_indices, unknowns.get_indexer(pdf["other"])] = pdf["coefficient"]
        values = np.linalg.solve(matrix, np.bincount(row_indices, pdf["constant"]))
        return pd.DataFrame(
            {"system": pdf["system"][0], "unknown": unknowns, "value": values}
        )

    return terms.groupBy("system").applyInPandas(
        solve, "system int, unknown string, value double"
    )


def _solve_conjugate_gradient(terms: DataFrame) -> DataFrame:
    """Solve all systems as one block-diagonal system, using a Jacobi (diagonal) preconditioner."""
    value = col("value")
    residual = col("residual")
    direction = col("direction")
    preconditioned = residual / col("diagonal")
    diagonal_coefficient = when(col("unknown") == col("other"), col("coefficient"))
    state = terms.groupBy(*_UNKNOWN_KEY).agg(
        F.sum(diagonal_coefficient).alias("diagonal"),
        F.sum("constant").alias("residual"),
        lit(0.0).alias("value"),
        lit(0.0).alias("direction"),
    )
    previous_rho = 1.0
    while True:
        rho, max_residual = state.agg(
            F.sum(residual * preconditioned), F.max(F.abs(residual))
        ).first()
        if max_residual <= _TOLERANCE:
            return state.select(*_UNKNOWN_KEY, "value")
        state = state.withColumn(
            "direction", preconditioned + direction * (rho / previous_rho)
        )
        directions = state.selectExpr("system", "unknown AS other", "direction")
        matrix_vector_product = (
            terms.join(directions, ["system", "other"])
            .groupBy(*_UNKNOWN_KEY)
            .agg(F.sum(col("coefficient") * direction).alias("image"))
        )
        state = checkpoint(state.join(matrix_vector_product, _UNKNOWN_KEY))
        step = rho / state.agg(F.sum(direction * col("image"))).first()[0]
        state = state.withColumns(
            {
                "value": value + direction * step,
                "residual": residual - col("image") * step,
            }
        ).drop("image")
        previous_rho = rho
