"""Mix data sources according to target weights, with a cap on how often any document is repeated.

Water-filling allocates a target size to each source. The source is repeated for as many full epochs as
fit, and the remainder of its target is sampled from its documents in a seeded pseudo-random order.
"""

import math

from pyspark.sql import DataFrame

from larder.functions.sql import literal, aliased_columns, quoted
from larder.llm.documents import WORD_PATTERN, select_valid_documents
from larder.operators.joins import skew_join
from larder.workspace import materialize, materialize_with_metrics

# Wrapping the join key in a struct makes it null-safe, so documents with a null source form their own group.
_SOURCE_KEY_EXPR = "struct(string(source) AS source) AS key"
_WORD_COUNT_EXPR = f"bigint(regexp_count(text, {literal(WORD_PATTERN)})) AS size"


def allocate_by_water_filling(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` column to a DataFrame with ``weight`` and ``source_size`` columns.

    ``budget_share`` of the total size is allocated in proportion to weight. Targets above ``max_epochs``
    times their source's size are clamped and the excess is redistributed until none exceeds its cap. If
    the budget cannot be met, every source with a positive weight ends up at its cap.
    """
    cap_expr = f"({max_epochs}D * source_size)"
    water_level = 0.0
    n_clamped = -1
    while True:
        is_clamped = f"weight * {literal(water_level)} > {cap_expr}"
        state = sources.agg(
            *aliased_columns(
                n_clamped=f"count_if({is_clamped})",
                left=f"{budget_share}D * sum(source_size) - {max_epochs}D * sum(IF({is_clamped}, source_size, 0))",
                open_weight=f"sum(IF({is_clamped}, 0, weight))",
            )
        ).first()
        if state.n_clamped <= n_clamped or not state.open_weight:
            return sources.selectExpr(
                "*", f"least(weight * {literal(water_level)}, {cap_expr}) AS target"
            )
        water_level = state.left / state.open_weight
        n_clamped = state.n_clamped


class SourceMix:
    """A sampling plan giving the number of copies of each document in the mix. Sizes are measured in words.

    ``weights`` has ``source`` and ``weight`` columns. Multiple weights for a source are summed, and sources
    without a positive weight are excluded. Null is treated as a regular source. A source's sampled size
    differs from its target by at most half a document, or by less than one when the epoch cap prevents
    rounding up. Rows of a source that share an id are sampled together, and sources with no words are excluded.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budget_share: float = 1.0,
        max_epochs: float = 3.0,
        seed: int = 0,
    ) -> None:
        self._docs = docs
        self._draw = (
            f"shiftrightunsigned(xxhash64(bigint(doc_id), {literal(seed)}), 1) AS draw"
        )
        word_counts = select_valid_documents(docs, _SOURCE_KEY_EXPR).selectExpr(
            "doc_id", "key", _WORD_COUNT_EXPR
        )
        sizes, metrics = materialize_with_metrics(
            word_counts, "sizes", n_docs="count(*)"
        )
        self._sizes = sizes.selectExpr("*", self._draw)
        source_weights = weights.selectExpr(
            _SOURCE_KEY_EXPR, "greatest(nanvl(double(weight), 0), 0) AS weight"
        )
        sources = (
            sizes.unionByName(source_weights, allowMissingColumns=True)
            .groupBy("key")
            .agg(
                *aliased_columns(
                    source_size="coalesce(sum(size), 0)",
                    weight="coalesce(sum(weight), 0)",
                )
            )
        )
        targets = allocate_by_water_filling(
            materialize(sources, "sources"), budget_share, max_epochs
        )
        plans = targets.selectExpr(
            "*", "coalesce(floor(try_divide(target, source_size)), 0) AS epochs"
        ).selectExpr(
            "*",
            "target - epochs * source_size AS rest",
            f"({max_epochs}D - epochs) * source_size AS room",
        )
        cutoffs = self._cutoffs(plans, math.isqrt(metrics["n_docs"]).bit_length())
        self._plans = materialize(plans.join(cutoffs, "key", "left"), "mix")

    def plan(self) -> DataFrame:
        """Return the plan for each row: doc_id, size, source_size, target, taken (words sampled), source and n_copies."""
        planned = self._with_copies(self._sizes)
        return planned.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "n_copies * size AS taken",
            "key.source",
            "n_copies",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each input row, with all its columns, repeated ``n_copies`` times."""
        keyed_docs = self._docs.filter("doc_id IS NOT NULL").selectExpr(
            "struct(*) AS row", _SOURCE_KEY_EXPR, self._draw
        )
        repeated = self._with_copies(keyed_docs).selectExpr(
            "row", "explode(array_repeat(0, int(n_copies)))"
        )
        return repeated.select([f"row.{quoted(name)}" for name in self._docs.columns])

    def _with_copies(self, df: DataFrame) -> DataFrame:
        planned = skew_join(df, self._plans, ["key"], "inner", spread_by="draw")
        return planned.selectExpr("*", "epochs + IF(draw <= cutoff, 1, 0) AS n_copies")

    def _cutoffs(self, plans: DataFrame, bucket_bits: int) -> DataFrame:
        """Return each source's cutoff: the largest ``draw`` (sampling hash) included in its partial epoch.

        A histogram of the hashes locates the bucket where the cumulative size reaches the remaining target,
        and only that bucket is sorted. Each step handles about the square root of the number of rows.
        """
        shift = 63 - bucket_bits
        bucketed = self._sizes.selectExpr(
            "key", f"shiftright(draw, {shift}) AS bucket", "draw", "size"
        )
        cutoff_buckets = (
            bucketed.groupBy("key", "bucket")
            .agg(*aliased_columns(size="sum(size)"))
            .selectExpr(
                "*",
                "sum(size) OVER (PARTITION BY key ORDER BY bucket) - size AS before",
            )
            .join(plans, "key")
            .filter("before < rest AND rest <= before + size")
            .selectExpr(
                "key", "bucket", "rest - before AS rest", "room - before AS room"
            )
        )
        candidates = skew_join(
            bucketed,
            materialize(cutoff_buckets, "buckets"),
            ["key", "bucket"],
            "inner",
            spread_by="draw",
        )
        running_totals = (
            candidates.groupBy("key", "draw", "rest", "room")
            .agg(*aliased_columns(size="sum(size)"))
            .selectExpr(
                "*", "sum(size) OVER (PARTITION BY key ORDER BY draw) AS reached"
            )
        )
        return running_totals.filter(
            "reached - size < rest AND rest <= reached"
        ).selectExpr(
            "key",
            "IF(reached - size / 2 <= rest AND reached <= room, draw, draw - 1) AS cutoff",
        )
