"""Linear models of the key nutrients: a two-component PCA and a regression for kcal per gram.

All passes over the data are Spark aggregations. Only the resulting small matrices are collected to the driver.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from larder.functions.sql import array_literal, case_when, literal, aliased_columns
from larder.nutrition.labels import KEY_NUTRIENTS

ENERGY_FACTOR_COLUMNS = {
    "protein_factor": "protein_g",
    "fat_factor": "fat_g",
    "carbohydrate_factor": "carbohydrate_g",
}
MIN_FOODS_TO_FIT = 10
# Nutrients are treated as linearly dependent if their normalized Gram matrix has an eigenvalue below this.
_SINGULARITY_TOLERANCE = 1e-12


def compute_nutrient_pca(key_nutrient_matrix: DataFrame) -> DataFrame:
    """Return (fdc_id, pc1, pc2, explained_share) from a PCA of the standardized log nutrient values.

    A constant nutrient is standardized to 0. Signs are chosen so that each component's largest loading is positive.
    """
    complete_rows = key_nutrient_matrix.filter(
        " AND ".join(f"{name} >= 0" for name in KEY_NUTRIENTS)
    )
    log_values = complete_rows.select(
        "fdc_id", *aliased_columns(**{name: f"log1p({name})" for name in KEY_NUTRIENTS})
    )
    means, scales, covariance = log_values.selectExpr(
        _build_array_expr("coalesce(avg({0}), 0)", KEY_NUTRIENTS),
        _build_array_expr(
            "IF(min({0}) < max({0}) AND stddev_pop({0}) > 0, 1 / stddev_pop({0}), 0)",
            KEY_NUTRIENTS,
        ),
        _build_pairwise_array_expr("coalesce(covar_pop({0}, {1}), 0)", KEY_NUTRIENTS),
    ).first()
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.array(covariance) * np.outer(scales, scales)
    )

    def build_projection_expr(eigenvector: np.ndarray) -> str:
        weights = eigenvector * np.sign(max(eigenvector, key=abs)) * scales
        terms = zip(KEY_NUTRIENTS, means, weights)
        return " + ".join(
            f"({name} - {literal(mean)}) * {literal(weight)}"
            for name, mean, weight in terms
        )

    explained_variance_ratio = (
        literal(eigenvalues[-2:].sum() / eigenvalues.sum())
        if any(scales)
        else "double(NULL)"
    )
    pca_columns = aliased_columns(
        pc1=build_projection_expr(eigenvectors[:, -1]),
        pc2=build_projection_expr(eigenvectors[:, -2]),
        explained_share=explained_variance_ratio,
    )
    return log_values.select("fdc_id", *pca_columns)


def fit_energy_factors(key_nutrient_matrix: DataFrame) -> DataFrame:
    """Fit kcal per gram of protein, fat and carbohydrate by least squares for each food type, and report the RMSE.

    The factors are null when the normal equations are singular.
    """
    macro_columns = list(ENERGY_FACTOR_COLUMNS.values())
    range_checks = [f"{name} BETWEEN 0 AND 100" for name in macro_columns]
    foods = key_nutrient_matrix.filter(
        " AND ".join([*range_checks, "energy_kcal BETWEEN 0 AND 900"])
    )
    agg_columns = aliased_columns(
        products=_build_pairwise_array_expr("sum({0} * {1})", macro_columns),
        targets=_build_array_expr("sum({0} * energy_kcal)", macro_columns),
    )
    factor_cases = {
        f"data_type_norm = {literal(food_type)}": array_literal(
            _solve_normal_equations(np.array(gram_matrix), moment_vector), "double"
        )
        for food_type, gram_matrix, moment_vector in foods.groupBy("data_type_norm")
        .agg(*agg_columns)
        .collect()
    }
    factors_expr = case_when(factor_cases, "CAST(NULL AS array<double>)")
    with_factors = foods.select(
        "*",
        *aliased_columns(
            **{
                name: f"({factors_expr})[{i}]"
                for i, name in enumerate(ENERGY_FACTOR_COLUMNS)
            }
        ),
    )
    predicted_kcal = " + ".join(
        f"{factor} * {name}" for factor, name in ENERGY_FACTOR_COLUMNS.items()
    )
    fit_summary = with_factors.groupBy("data_type_norm", *ENERGY_FACTOR_COLUMNS).agg(
        *aliased_columns(
            n_foods="count(*)",
            rmse=f"sqrt(avg(pow({predicted_kcal} - energy_kcal, 2)))",
        )
    )
    return fit_summary.filter(f"n_foods >= {MIN_FOODS_TO_FIT}").select(
        "data_type_norm", "n_foods", *ENERGY_FACTOR_COLUMNS, "rmse"
    )


def _solve_normal_equations(
    gram_matrix: np.ndarray, moment_vector: list[float]
) -> list[float | None]:
    norms = np.sqrt(gram_matrix.diagonal())
    if (
        not norms.all()
        or np.linalg.eigvalsh(gram_matrix / np.outer(norms, norms))[0]
        < _SINGULARITY_TOLERANCE
    ):
        return [None] * len(moment_vector)
    return np.linalg.solve(gram_matrix, moment_vector).tolist()


def _build_array_expr(template: str, columns: Sequence[str]) -> str:
    return f"array({', '.join(map(template.format, columns))})"


def _build_pairwise_array_expr(template: str, columns: Sequence[str]) -> str:
    row_exprs = (
        _build_array_expr(template.format(column, "{0}"), columns) for column in columns
    )
    return f"array({', '.join(row_exprs)})"
