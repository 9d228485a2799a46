"""Tests for imputing missing nutrient values when the model is too large to broadcast."""

from larder.analytics.completion import impute_nutrients
from tests.comparison import assert_same_rows, get_physical_plan


def test_frequent_features_use_broadcast_join_without_changing_estimates(
    spark, configure
):
    foods = spark.range(600).selectExpr(
        "id AS fdc_id", "'soup ' || id % 200 AS description", "'A' AS food_category"
    )
    cells = foods.selectExpr(
        "fdc_id",
        "explode(array('Fat', 'Salt')) AS nutrient_col",
        "double(fdc_id) AS value",
    )
    expected = impute_nutrients(cells, foods, "fdc_id % 7 = 0").toArrow()
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    estimates = impute_nutrients(cells, foods, "fdc_id % 7 = 0")
    assert "BroadcastHashJoin LeftOuter" in get_physical_plan(estimates)
    assert_same_rows(estimates, expected)
