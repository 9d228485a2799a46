"""Tests for approximate and model-based queries, using brute force, error bounds or held-out rows."""

import numpy as np
import pandas as pd
import pytest

from larder.analytics import clusters, completion, linear_models
from larder.nutrition.labels import KEY_NUTRIENTS
from larder.plans import models, reports
from larder.search.field_weights import learn_field_weights
from larder.search.index import build_text_index
from larder.sources.tables import create_small_table
from tests.comparison import (
    assert_same_rows,
    run_reference_query,
    collect_sorted_rows,
    run_sql,
)

MACRONUTRIENT_COLUMNS = ["protein_g", "fat_g", "carbohydrate_g"]


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def to_pandas(df):
    return df.toArrow().to_pandas()


def load_key_nutrients(data_dir):
    return (
        run_reference_query("key_nutrient_matrix", data_dir)
        .to_pandas()
        .set_index("fdc_id")
        .sort_index()
    )


def load_cells_per_100g(data_dir):
    return (
        run_reference_query("finite_cells", data_dir)
        .to_pandas()
        .query("value_basis == 'per_100g'")
    )


def load_valid_points(data_dir):
    points = load_key_nutrients(data_dir)[[*MACRONUTRIENT_COLUMNS, "sodium_mg"]] / [
        1,
        1,
        1,
        100,
    ]
    return points[((points >= 0) & (points <= 100)).all(axis=1)]


def make_nutrient_matrix(spark, rows):
    """Build a key nutrient matrix of branded foods from (energy, protein, fat, carbohydrate, sodium) rows."""
    columns = dict(zip(KEY_NUTRIENTS, np.array(rows, dtype=float).T))
    return create_small_table(
        spark,
        fdc_id=range(len(rows)),
        data_type_norm=["Branded"] * len(rows),
        **columns,
    )


def test_approx_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    groups = load_cells_per_100g(data_dir).groupby(["data_type_norm", "nutrient_col"])[
        "value"
    ]
    actual = reports.approx_nutrient_quantiles(spark, data_dir).collect()
    assert len(actual) == groups.ngroups
    for row in actual:
        values = np.sort(groups.get_group(row[:2]))
        assert row.n_foods == len(values)
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.99), row[3:]):
            ranks = np.flatnonzero(values == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.01 * len(values) + 1
            )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    long_df = (
        run_reference_query("long_table", data_dir)
        .to_pandas(types_mapper=pd.ArrowDtype)
        .dropna(subset=["fdc_id", "amount"])
    )
    groups = pd.concat([long_df, long_df.assign(data_type_norm="All")]).groupby(
        ["nutrient_col", "data_type_norm"]
    )
    exact_counts = groups.agg(
        {"row_seq": "size", "fdc_id": "nunique", "brand_owner": "nunique"}
    )
    actual = reports.approx_nutrient_reach(spark, data_dir).collect()
    assert len(actual) == len(exact_counts)
    for row in actual:
        n_rows, *distinct_counts = exact_counts.loc[row[:2]]
        assert row.n_rows == n_rows
        assert all(
            abs(estimate - n) <= (max(2, 0.05 * n) if n else 0)
            for estimate, n in zip(row[3:], distinct_counts)
        )


def test_similar_foods_match_brute_force_nearest_neighbors(spark, data_dir):
    points = load_valid_points(data_dir)
    actual = to_pandas(models.similar_foods(spark, data_dir)).sort_values(
        ["fdc_id", "position"]
    )
    distances = np.linalg.norm(points.to_numpy()[:, None] - points.to_numpy(), axis=2)
    assert np.allclose(actual.distance, np.sort(distances)[:, 1:6].ravel())
    get_positions = points.index.get_indexer
    assert np.allclose(
        actual.distance,
        distances[get_positions(actual.fdc_id), get_positions(actual.neighbor_id)],
    )
    assert (actual.fdc_id != actual.neighbor_id).all() and not actual.duplicated(
        ["fdc_id", "neighbor_id"]
    ).any()


def test_panel_completion_fills_only_missing_nutrients(spark, small_dir):
    cells = load_cells_per_100g(small_dir)[["fdc_id", "nutrient_col", "value"]]
    matches = to_pandas(models.match_branded_to_generic(spark, small_dir)).query(
        "similarity >= 0.5"
    )
    candidates = matches[matches.fdc_id.isin(cells.fdc_id)].merge(
        cells.rename(columns={"fdc_id": "generic_id"})
    )
    existing_keys = set(zip(cells.fdc_id, cells.nutrient_col))
    expected = [
        (row.fdc_id, row.nutrient_col, row.value, row.generic_id, row.similarity)
        for row in candidates.itertuples()
        if row.value >= 0 and (row.fdc_id, row.nutrient_col) not in existing_keys
    ]
    assert expected and collect_sorted_rows(
        models.complete_branded_panels(spark, small_dir)
    ) == sorted(expected)


def test_product_families_match_connected_components(spark, data_dir):
    products = run_sql(
        data_dir,
        "SELECT fdc_id, brand_owner, description FROM branded_food JOIN food USING (fdc_id)",
    )
    keys = [
        (row["fdc_id"], row["barcode"])
        for row in run_reference_query("product_versions", data_dir).to_pylist()
    ]
    for fdc_id, *texts in (row.values() for row in products.to_pylist()):
        if all(name_key := tuple((text or "").strip().lower() for text in texts)):
            keys.append((fdc_id, name_key))
    families = {fdc_id: {fdc_id} for fdc_id in products["fdc_id"].to_pylist()}
    first_id_by_key = {}
    for fdc_id, key in keys:
        merged = families[fdc_id] | families[first_id_by_key.setdefault(key, fdc_id)]
        families.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (fdc_id, min(family), len(family)) for fdc_id, family in families.items()
    )
    assert collect_sorted_rows(reports.product_families(spark, data_dir)) == expected


def test_clusters_converge_and_are_numbered_by_lowest_food_id(spark, data_dir):
    points = load_valid_points(data_dir)
    actual = (
        to_pandas(models.nutrient_clusters(spark, data_dir))
        .set_index("fdc_id")
        .sort_index()
    )
    assert list(actual.index) == list(points.index) and list(
        actual.cluster_no.unique()
    ) == list(range(1, 13))
    centers = np.stack(actual.groupby("cluster_no").center.first())
    assert np.allclose(
        actual.distance,
        np.linalg.norm(points.to_numpy()[:, None] - centers, axis=2).min(axis=1),
    )
    assert np.allclose(
        actual.distance, np.linalg.norm(points - np.stack(actual.center), axis=1)
    )
    within_cluster_sse = (
        ((points - points.groupby(actual.cluster_no).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert within_cluster_sse >= 0.99 * (actual.distance**2).sum()


@pytest.mark.parametrize("n_distinct", [1, 3, 13])
def test_clusters_are_never_empty(spark, n_distinct):
    foods = make_nutrient_matrix(
        spark, [(0, min(i, n_distinct - 1) / 10, 1, 1, 1) for i in range(300)]
    )
    actual = clusters.cluster_by_nutrients(foods)
    assert {row.cluster_no for row in actual.collect()} == set(
        range(1, min(n_distinct, 12) + 1)
    )


def test_nutrient_pca_matches_numpy_svd(spark, data_dir):
    values = load_key_nutrients(data_dir)[list(KEY_NUTRIENTS)]
    log_values = np.log1p(values[(values >= 0).all(axis=1)])
    standardized = (log_values - log_values.mean()) / log_values.std(ddof=0)
    _, singular_values, components = np.linalg.svd(standardized, full_matrices=False)
    components = np.array(
        [vector * np.sign(max(vector, key=abs)) for vector in components[:2]]
    )
    actual = to_pandas(models.nutrient_map(spark, data_dir)).sort_values("fdc_id")
    assert list(actual.fdc_id) == list(log_values.index)
    assert np.allclose(actual[["pc1", "pc2"]], standardized @ components.T)
    assert np.allclose(
        actual.explained_share,
        (singular_values[:2] ** 2).sum() / (singular_values**2).sum(),
    )


def test_pca_projects_constant_nutrients_to_origin(spark):
    actual = linear_models.compute_nutrient_pca(
        make_nutrient_matrix(spark, [(0.1, 0.7, 3, 0, 5)] * 7)
    )
    assert set(collect_sorted_rows(actual.drop("fdc_id"))) == {(0.0, 0.0, None)}


def test_energy_factors_match_least_squares_fit(spark, data_dir):
    foods = load_key_nutrients(data_dir)
    foods = foods[
        (
            (foods[MACRONUTRIENT_COLUMNS] >= 0) & (foods[MACRONUTRIENT_COLUMNS] <= 100)
        ).all(axis=1)
        & foods.energy_kcal.between(0, 900)
    ]
    groups = {
        name: group
        for name, group in foods.groupby("data_type_norm")
        if len(group) >= 10
    }
    actual = collect_sorted_rows(models.fit_energy_factors(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (name, len(group)) for name, group in groups.items()
    ]
    for name, n_foods, *fit in actual:
        factors, (sse,), *_ = np.linalg.lstsq(
            groups[name][MACRONUTRIENT_COLUMNS], groups[name].energy_kcal
        )
        assert fit == pytest.approx([*factors, np.sqrt(sse / n_foods)], rel=1e-9)


@pytest.mark.parametrize("fat_per_protein", [0, 0.3])
def test_energy_factors_are_null_for_rank_deficient_input(spark, fat_per_protein):
    foods = make_nutrient_matrix(
        spark, [(100, i, fat_per_protein * i, i * i % 7, 0) for i in range(12)]
    )
    assert collect_sorted_rows(linear_models.fit_energy_factors(foods)) == [
        ("Branded", 12, None, None, None, None)
    ]


def test_held_out_category_accuracy_is_at_least_90_percent(spark, medium_dir):
    profiles = run_reference_query("food_profiles", medium_dir).to_pandas()
    predictions = to_pandas(models.predict_food_category(spark, medium_dir))
    is_training = profiles.food_category.notna() & (profiles.fdc_id % 5 != 0)
    assert sorted(predictions.fdc_id) == sorted(profiles.fdc_id[~is_training])
    assert predictions.predicted_category.isin(
        profiles.food_category[is_training]
    ).all()
    held_out = predictions.query("row_role == 'held_out'")
    assert (held_out.predicted_category == held_out.food_category).mean() >= 0.9


def test_held_out_categories_are_excluded_from_training(spark):
    text_columns = {"description": ["soup", "jam", None], "ingredients": ["", "", None]}
    profiles = create_small_table(
        spark, fdc_id=[1, 2, 3], food_category=["A", "B", None], **text_columns
    )
    predictions = completion.predict_categories(profiles, held_out="fdc_id = 2")
    assert collect_sorted_rows(predictions) == [
        (2, "held_out", "B", "A"),
        (3, "unlabelled", None, "A"),
    ]
    assert (
        collect_sorted_rows(
            completion.predict_categories(profiles, held_out="true"),
            "predicted_category",
        )
        == [(None,)] * 3
    )


def test_imputation_outperforms_median_baseline(spark, medium_dir):
    cells = load_cells_per_100g(medium_dir).query("value >= 0")
    nutrient_counts = cells.nutrient_col.value_counts()
    common_nutrients = nutrient_counts.index[
        4 * nutrient_counts >= cells.fdc_id.nunique()
    ]
    training_cells = cells[cells.row_seq % 10 != 0]
    imputed = to_pandas(models.impute_missing_nutrients(spark, medium_dir))
    all_keys = {
        (fdc_id, nutrient)
        for fdc_id in cells.fdc_id.unique()
        for nutrient in common_nutrients
    }
    missing_keys = all_keys - set(
        zip(training_cells.fdc_id, training_cells.nutrient_col)
    )
    assert sorted(zip(imputed.fdc_id, imputed.nutrient_col)) == sorted(missing_keys)
    assert imputed.estimate.between(0, np.inf, inclusive="left").all()
    held_out = imputed.query("row_role == 'held_out'")
    medians = held_out.nutrient_col.map(
        training_cells.groupby("nutrient_col").value.median()
    )
    log_actual = np.log1p(held_out.actual_value)
    model_mae, baseline_mae = (
        (np.log1p(predicted) - log_actual).abs().mean()
        for predicted in (held_out.estimate, medians)
    )
    assert model_mae <= 0.6 * baseline_mae


def test_held_out_values_do_not_leak_into_estimates(spark):
    foods = create_small_table(
        spark,
        fdc_id=range(40),
        description=["soup", None] * 20,
        food_category=["A"] * 40,
    )
    held_out_condition = "fdc_id < 9 OR nutrient_col = 'all hidden'"

    def compute_estimates(held_out_value):
        value_expr = (
            f"IF({held_out_condition}, {held_out_value}, double(fdc_id)) AS value"
        )
        cells = foods.selectExpr(
            "fdc_id", "explode(array('', 'all hidden')) AS nutrient_col"
        ).selectExpr("*", value_expr)
        return completion.impute_nutrients(cells, foods, held_out_condition).drop(
            "actual_value"
        )

    assert_same_rows(compute_estimates(0).dropna(), compute_estimates(1000))


def test_learns_field_weights_from_clicks(spark):
    corpus = spark.range(200).selectExpr(
        "id",
        "IF(id < 20, 'soup', 'jam') AS name",
        "IF(id div 20 = 1, 'soup', 'salt') AS made_of",
        "'x' AS unused",
    )
    requests = spark.range(300).selectExpr(
        "id AS request_id", "'soup' AS query_text", "id % 22 AS opened"
    )
    index = build_text_index(corpus, "id", ["name", "made_of", "unused"])
    by_field = {
        row.field: row
        for row in learn_field_weights(
            index, requests, "opened", "request_id >= 240"
        ).collect()
    }
    assert (
        by_field["name"].weight
        > by_field["unused"].weight
        == 1
        > by_field["made_of"].weight
    )
    assert (
        by_field["name"].learned_weights_loss
        < by_field["name"].equal_weights_loss
        == pytest.approx(np.log(40))
    )
    assert by_field["name"].converged and by_field["name"].n_steps > 0
    assert (
        not learn_field_weights(
            index, requests, "opened", "request_id >= 240", max_steps=0
        )
        .first()
        .converged
    )


def test_large_vocabulary_needs_more_hashed_features(spark):
    # Each food is described by one of 60,000 words.
    profiles = spark.range(120_000).selectExpr(
        "id AS fdc_id",
        "string(id div 2 % 5) AS food_category",
        "'w' || id div 2 AS description",
        "'' AS ingredients",
    )

    def compute_accuracy(n_features):
        predictions = completion.predict_categories(
            profiles, "fdc_id % 74 = 0", n_features
        )
        return predictions.selectExpr(
            "avg(int(predicted_category = food_category))"
        ).first()[0]

    assert compute_accuracy(2**12) < 0.5 < 0.9 < compute_accuracy(2**20)
