"""Learn per-field ranking weights from click logs.

With weights, a slot's term frequency is the weighted sum over the fields, as in BM25F. The
probability that a user clicks a match is modelled as proportional to exp(score), and the weights
that maximize the likelihood of the logged clicks are found by Fisher scoring. Training uses every
match of every clicked search; matches with identical features are pre-aggregated.
"""

from itertools import combinations_with_replacement, count

import numpy as np
from pyspark.sql import DataFrame, Row

from larder.functions.sql import literal, aliased_columns
from larder.operators.joins import skew_join
from larder.operators.partitioning import estimate_task_count_for_rows
from larder.search import bm25
from larder.search.index import TextIndex
from larder.search.matching import build_matcher
from larder.search.slots import analyze_searches
from larder.sources.tables import create_small_table
from larder.workspace import materialize

# Shrinks log weights towards 0, so a field with no click signal keeps a weight of 1.
L2_PENALTY = 1.0
# Stop once a step's predicted gain in log likelihood per click falls below this threshold.
TOLERANCE = 2e-3
# Maximum change in any log weight per step. Scores saturate, so large steps overshoot.
MAX_STEP_SIZE = 1.5
# A match with its pattern uses as much memory as this many narrow rows.
_MATCH_WEIGHT = 3


def learn_field_weights(
    index: TextIndex,
    requests: DataFrame,
    clicked_id_column: str,
    held_out: str,
    max_steps: int = 200,
) -> DataFrame:
    """Return one row per field with its learned ``weight``, for use as an index's ``field_weights``.

    Requests that satisfy the SQL predicate ``held_out`` are excluded from training. Their mean negative
    log likelihood is reported for both equal and learned weights; lower is better.
    ``converged`` is false if the tolerance is not reached within ``max_steps`` steps, rejected ones included.
    """
    patterns = _aggregate_match_patterns(index, requests, clicked_id_column, held_out)
    log_weights = np.zeros(len(index.fields))
    baseline_fit = fit = _evaluate(patterns, index, log_weights)
    step = _fisher_scoring_step(fit, log_weights)
    for n_steps in count():
        converged = (
            step @ (np.array(fit.gradient) - L2_PENALTY * log_weights)
            <= TOLERANCE * fit.n_training
        )
        if converged or n_steps == max_steps:
            break
        candidate_fit = _evaluate(patterns, index, log_weights + step)
        if _regularized_loss(candidate_fit, log_weights + step) < _regularized_loss(
            fit, log_weights
        ):
            fit = candidate_fit
            log_weights = log_weights + step
            step = _fisher_scoring_step(fit, log_weights)
        else:
            step = step / 2
    weights = create_small_table(
        requests.sparkSession, field=index.fields, weight=np.exp(log_weights).tolist()
    )
    return weights.select(
        "*",
        *aliased_columns(
            n_training_clicks=literal(fit.n_training),
            n_held_out_clicks=literal(fit.n_held_out),
            equal_weights_loss=f"try_divide({literal(baseline_fit.held_out_loss)}, {fit.n_held_out})",
            learned_weights_loss=f"try_divide({literal(fit.held_out_loss)}, {fit.n_held_out})",
            n_steps=literal(n_steps),
            converged=str(converged),
        ),
    )


def _aggregate_match_patterns(
    index: TextIndex, requests: DataFrame, clicked_id_column: str, held_out: str
) -> DataFrame:
    """Count matches and clicks by search, document length and term frequency pattern."""
    clicked_requests = requests.dropna(
        subset=["query_text", clicked_id_column]
    ).selectExpr(
        "request_id",
        "query_text",
        f"{clicked_id_column} AS {index.id_column}",
        f"{held_out} AS held_out",
    )
    searches = analyze_searches(clicked_requests)
    join_keys = ["search", index.id_column]
    click_counts = (
        skew_join(
            clicked_requests.distinct(),
            searches,
            ["query_text"],
            "inner",
            spread_by="request_id",
        )
        .groupBy(*join_keys)
        .agg(
            *aliased_columns(
                n_training="count_if(NOT held_out)", n_held_out="count_if(held_out)"
            )
        )
    )
    field_tf_exprs = ", ".join(
        f"sum(IF(field = {literal(field)}, tf, 0))" for field in index.fields
    )
    matcher = build_matcher(index, searches, ["doc_length"], f"array({field_tf_exprs})")
    matches = matcher.matches()
    max_matches = matcher.searches.selectExpr(
        "coalesce(sum(array_min(reach)), 0)"
    ).first()[0]
    pattern_expr = "zip_with(idf, evidence, (weight, counts) -> struct(weight AS idf, counts AS tf))"
    return materialize(
        matches.selectExpr(*join_keys, "doc_length", f"{pattern_expr} AS pattern")
        .repartition(
            estimate_task_count_for_rows(matches, _MATCH_WEIGHT * max_matches),
            *join_keys,
        )
        .join(click_counts, join_keys, "left")
        .fillna(0, ["n_training", "n_held_out"])
        .groupBy("search", "doc_length", "pattern")
        .agg(
            *aliased_columns(
                n_matches="count(*)",
                n_training="sum(n_training)",
                n_held_out="sum(n_held_out)",
            )
        ),
        "match-patterns",
    )


def _score_patterns(
    patterns: DataFrame, index: TextIndex, log_weights: np.ndarray
) -> DataFrame:
    """Add each pattern's ``score`` and ``slope_<i>``, its derivative with respect to field i's log weight."""
    weighted_tfs = [
        f"{literal(weight)} * slot.tf[{i}]"
        for i, weight in enumerate(np.exp(log_weights))
    ]
    tf = f"({' + '.join(weighted_tfs)})"
    half_saturation = f"({bm25.half_saturation_tf('doc_length', index.mean_length)})"

    def sum_over_slots(expr: str) -> str:
        return f"aggregate(pattern, 0D, (total, slot) -> total + {expr})"

    # Subtracting each slot's IDF shifts all matches of a search equally and keeps exp() in range.
    score = sum_over_slots(
        f"{bm25.slot_score('slot.idf', tf, 'doc_length', index.mean_length)} - slot.idf"
    )
    dscore_dtf = f"slot.idf * {literal(bm25.K1 + 1)} * {half_saturation} / pow({tf} + {half_saturation}, 2)"
    slopes = {
        f"slope_{i}": sum_over_slots(f"{dscore_dtf} * {field_tf}")
        for i, field_tf in enumerate(weighted_tfs)
    }
    return patterns.select(
        "*", *aliased_columns(score=f"least(greatest({score}, -500), 500)", **slopes)
    )


def _evaluate(patterns: DataFrame, index: TextIndex, log_weights: np.ndarray) -> Row:
    """Compute the losses, gradient and upper triangle of the Fisher information at these weights in one pass."""
    slopes = [f"slope_{i}" for i in range(len(log_weights))]
    unnormalized_prob = "n_matches * exp(score)"

    def expected_value(expr: str) -> str:
        return f"(sum({unnormalized_prob} * {expr}) / sum({unnormalized_prob}))"

    def negative_log_likelihood(clicks_column: str) -> str:
        return f"sum({clicks_column}) * ln(sum({unnormalized_prob})) - sum({clicks_column} * score)"

    gradient = {
        f"by_{slope}": f"sum(n_training * {slope}) - sum(n_training) * {expected_value(slope)}"
        for slope in slopes
    }
    information = {
        f"{a}_{b}": f"sum(n_training) * ({expected_value(f'{a} * {b}')} - {expected_value(a)} * {expected_value(b)})"
        for a, b in combinations_with_replacement(slopes, 2)
    }
    aggregations = {
        "n_training": "sum(n_training)",
        "n_held_out": "sum(n_held_out)",
        "training_loss": negative_log_likelihood("n_training"),
        "held_out_loss": negative_log_likelihood("n_held_out"),
        **gradient,
        **information,
    }
    search_stats = (
        _score_patterns(patterns, index, log_weights)
        .groupBy("search")
        .agg(*aliased_columns(**aggregations))
    )
    totals = search_stats.select(
        *aliased_columns(**{name: f"coalesce(sum({name}), 0)" for name in aggregations})
    )
    array_columns = aliased_columns(
        gradient=f"array({', '.join(gradient)})",
        information=f"array({', '.join(information)})",
    )
    return totals.select("*", *array_columns).first()


def _regularized_loss(fit: Row, log_weights: np.ndarray) -> float:
    return fit.training_loss + L2_PENALTY * (log_weights @ log_weights) / 2


def _fisher_scoring_step(fit: Row, log_weights: np.ndarray) -> np.ndarray:
    n_fields = len(log_weights)
    information = np.zeros((n_fields, n_fields))
    information[np.triu_indices(n_fields)] = fit.information
    information += np.triu(information, 1).T + L2_PENALTY * np.eye(n_fields)
    step = np.linalg.solve(
        information, np.array(fit.gradient) - L2_PENALTY * log_weights
    )
    return step / max(1.0, np.abs(step).max() / MAX_STEP_SIZE)
