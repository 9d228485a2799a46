"""Imputation of missing categories and common nutrient values from a food's text.

Both models take a SQL condition that holds labelled rows out of training. These rows are also
scored, so that every run can be evaluated against known values.
"""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame

from larder.functions.sql import array_literal, literal, aliased_columns
from larder.functions.tokens import tokens
from larder.nutrition.labels import collect_labels
from larder.operators.joins import hot_key_broadcast_join
from larder.operators.partitioning import repartition_by_key, ensure_parallelism
from larder.workspace import materialize, materialize_with_metrics

MIN_LABEL_COVERAGE = 0.25
# Each feature's variance is smoothed with this many pseudo-observations at the label's global variance.
PRIOR_PSEUDOCOUNT = 2
# Features are weighted by their precision raised to this power, so the most informative ones dominate.
WEIGHT_EXPONENT = 4


def predict_categories(
    profiles: DataFrame, held_out: str, n_features: int = 2**16
) -> DataFrame:
    """Predict categories for the ``unlabelled`` and ``held_out`` profiles from descriptions and ingredients.

    Uses complement naive Bayes, which unlike the multinomial variant does not favour large categories.
    Unigrams and bigrams are hashed into ``n_features`` buckets, and the model stores one weight per bucket
    and category. Rare terms collide once they far outnumber the buckets, so scale ``n_features`` with the vocabulary.
    """
    role_expr = f"CASE WHEN food_category IS NULL THEN 'unlabelled' WHEN {held_out} THEN 'held_out' ELSE 'training' END"
    ingredient_features = f"transform({tokens('ingredients')}, word -> 'has:' || word)"
    tokenized = ensure_parallelism(profiles, "fdc_id").selectExpr(
        "*", f"{tokens('description')} AS words"
    )
    foods, metrics = materialize_with_metrics(
        tokenized.select(
            "fdc_id",
            "food_category",
            *aliased_columns(
                row_role=role_expr,
                clues=_build_features_expr("words", ingredient_features),
            ),
        ),
        "category-clues",
        n_training="count_if(row_role = 'training')",
    )
    hashed = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=n_features
    ).transform(foods)
    training_rows = hashed.filter("row_role = 'training'")
    scoring_rows = hashed.filter("row_role <> 'training'")
    if metrics["n_training"]:
        label_indexer = StringIndexer(
            inputCol="food_category", outputCol="label", stringOrderType="alphabetAsc"
        ).fit(training_rows)
        model = NaiveBayes(modelType="complement", smoothing=0.1).fit(
            label_indexer.transform(training_rows)
        )
        label_decoder = IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=label_indexer.labels,
        )
        predictions = label_decoder.transform(model.transform(scoring_rows))
    else:
        predictions = scoring_rows.selectExpr("*", "string(NULL) AS predicted_category")
    return predictions.select(
        "fdc_id", "row_role", "food_category", "predicted_category"
    )


def impute_nutrients(cells: DataFrame, profiles: DataFrame, held_out: str) -> DataFrame:
    """Estimate the ``missing`` and ``held_out`` cells of common nutrient labels.

    A food's features (``clues``) are its category and the unigrams and bigrams of its description. Each
    feature predicts the mean log value of the foods that share it, and is weighted by its precision.
    """
    foods, n_foods = _build_food_features(cells, profiles, held_out)
    variances = _get_common_label_variances(foods, n_foods)
    labels_expr = array_literal(variances, "string")
    dense_rows = foods.selectExpr(
        "fdc_id", "clues", f"transform({labels_expr}, label -> cells[label]) AS cells"
    )
    exploded_cells = repartition_by_key(dense_rows, "fdc_id").selectExpr(
        "fdc_id", "clues", "posexplode(cells) AS (label_no, cell)"
    )
    model = materialize(
        _fit_feature_model(
            exploded_cells.filter("NOT cell.hidden"), list(variances.values())
        ),
        "clue-model",
    )
    scoring_rows = exploded_cells.filter("cell IS NULL OR cell.hidden").selectExpr(
        "fdc_id", "label_no", "cell.value AS actual_value", "explode(clues) AS clue"
    )
    feature_usage = foods.selectExpr("explode(clues) AS clue")
    estimates = (
        hot_key_broadcast_join(
            scoring_rows,
            model,
            ["clue", "label_no"],
            "left",
            usage=feature_usage,
            rows_per_key=max(len(variances), 1),
        )
        .groupBy("fdc_id", "label_no", "actual_value")
        .agg(
            *aliased_columns(
                estimate="expm1(coalesce(sum(trust * mean) / sum(trust), 0))"
            )
        )
    )
    metadata_columns = aliased_columns(
        nutrient_col=f"{labels_expr}[label_no]",
        row_role="IF(actual_value IS NULL, 'missing', 'held_out')",
    )
    return estimates.select("fdc_id", *metadata_columns, "actual_value", "estimate")


def _build_food_features(
    cells: DataFrame, profiles: DataFrame, held_out: str
) -> tuple[DataFrame, int]:
    """Return one row per food in ``cells``, with its features and a label-to-cell map, plus the row count."""
    entry_expr = f"struct(nutrient_col, struct(value, {held_out} AS hidden))"
    agg_columns = aliased_columns(cells=f"map_from_entries(collect_list({entry_expr}))")
    cells_by_food = cells.repartition("fdc_id").groupBy("fdc_id").agg(*agg_columns)
    tokenized = cells_by_food.join(profiles, "fdc_id", "left").selectExpr(
        "*", f"{tokens('description')} AS words"
    )
    features_expr = _build_features_expr(
        "words", "array('all:', 'category:' || coalesce(food_category, ''))"
    )
    foods, metrics = materialize_with_metrics(
        tokenized.select("fdc_id", "cells", *aliased_columns(clues=features_expr)),
        "clues",
        n="count(*)",
    )
    return foods, metrics["n"]


def _get_common_label_variances(foods: DataFrame, n_foods: int) -> dict[str, float]:
    """Map each common label to the variance of its training log values, plus an epsilon to keep it positive."""
    variance_expr = (
        "coalesce(var_pop(log1p(cell.value)) FILTER (WHERE NOT cell.hidden), 0) + 1e-6"
    )
    grouped = foods.selectExpr("explode(cells) AS (label, cell)").groupBy("label")
    common_labels = grouped.agg(
        *aliased_columns(n="count(*)", variance=variance_expr)
    ).filter(f"n >= {literal(MIN_LABEL_COVERAGE * n_foods)}")
    return dict(collect_labels(common_labels.select("label", "variance")))


def _fit_feature_model(training_cells: DataFrame, variances: list[float]) -> DataFrame:
    """Compute the ``mean`` log value and its weight (``trust``) for each feature and label."""
    log_values = training_cells.selectExpr(
        "explode(clues) AS clue", "label_no", "log1p(cell.value) AS level"
    )
    moments = log_values.groupBy("clue", "label_no").agg(
        *aliased_columns(n="count(*)", mean="avg(level)", variance="var_pop(level)")
    )
    relative_variance = f"variance / {array_literal(variances, 'double')}[label_no]"
    precision = f"(n - 1 + {PRIOR_PSEUDOCOUNT}) / (n * {relative_variance} + {PRIOR_PSEUDOCOUNT})"
    return moments.selectExpr(
        "clue", "label_no", "mean", f"pow({precision}, {WEIGHT_EXPONENT}) AS trust"
    )


def _build_features_expr(words: str, extra_features: str) -> str:
    bigrams = f"array_compact(transform({words}, (word, i) -> word || ' ' || get({words}, i + 1)))"
    return f"array_distinct(concat({words}, {bigrams}, {extra_features}))"
