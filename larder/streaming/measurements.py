"""Streaming jobs that process measurements and measurement corrections against a static dump."""

from pyspark.sql import DataFrame, SparkSession

from larder.functions.sql import aliased_columns
from larder.jobs.corrections import MEASUREMENT_FEED, live_rows
from larder.nutrition.cells import aggregate_first_amounts, scale_amounts
from larder.nutrition.counters import quality_counters
from larder.nutrition.foods import SCALING_COLUMNS, build_food_dimension
from larder.nutrition.measurements import (
    STANDARDIZED_COLUMNS,
    join_nutrient,
    build_nutrient_dimension,
    standardize,
)
from larder.operators.columns import normalize_nulls
from larder.operators.joins import broadcast_if_small, fits_broadcast
from larder.operators.partitioning import UNKNOWN_SIZE, stored_bytes
from larder.sources.dump import Dump
from larder.sources.keyed_table import KeyedTable
from larder.streaming.base import StreamJob
from larder.workspace import materialize

# Above this fraction of the food tables' size, a batch references too many foods for pre-filtering to help.
LARGE_BATCH_SHARE = 0.25


class _MeasurementStream(StreamJob):
    def __init__(self, spark: SparkSession, folder: str, dump: Dump):
        super().__init__(spark, folder)
        self.dump = dump
        self._foods = build_food_dimension(dump, *SCALING_COLUMNS)

    def _with_its_foods(self, batch: DataFrame) -> tuple[DataFrame, Dump]:
        """Return the batch and dump, filtering a large dump to a small batch's foods to avoid a full shuffle."""
        is_large_batch = (
            LARGE_BATCH_SHARE * stored_bytes(self._foods)
            < stored_bytes(batch)
            < UNKNOWN_SIZE
        )
        if is_large_batch or fits_broadcast(self._foods):
            return batch, self.dump
        batch = materialize(batch, "batch")
        return batch, self.dump.only_foods(
            materialize(batch.select("fdc_id").distinct(), "batch-foods")
        )

    def _dump_of(self, batch: DataFrame) -> Dump:
        measurements, dump = self._with_its_foods(normalize_nulls(batch))
        return dump.with_tables(food_nutrient=measurements)


class StandardizeStream(_MeasurementStream):
    """Standardizes and labels incoming measurements and appends them to the ``long`` table."""

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        standardized_df = join_nutrient(standardize(self._dump_of(batch)), self.dump)
        self.append(
            "long",
            standardized_df.selectExpr(*STANDARDIZED_COLUMNS, "nutrient_col"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.appended("long")


class CounterStream(_MeasurementStream):
    """Maintains the run log's quality counters per food type in the ``counters`` table.

    Totals are committed with the last applied batch ID, so replaying a batch is idempotent.
    """

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        counters = quality_counters(self._dump_of(batch), "data_type_norm")
        if not KeyedTable.exists(self.spark, self.path("counters")):
            KeyedTable.create(
                counters, self.path("counters"), ["data_type_norm"], batch_id=batch_id
            )
        elif (table := self.writable("counters")).properties["batch_id"] < batch_id:
            sums = aliased_columns(
                **{name: f"sum({name})" for name in counters.columns[1:]}
            )
            table.rewrite(
                counters.unionByName(table.read()).groupBy("data_type_norm").agg(*sums),
                batch_id=batch_id,
            )

    def result(self) -> DataFrame:
        return self.keyed("counters").read()


class FirstMeasurementStream(_MeasurementStream):
    """Upserts each matrix cell's first measurement into the ``cells`` table.

    A late row with a lower row_seq replaces the current value. The state store holds one small row
    per cell, and each batch writes only the cells it updated.
    """

    output_mode = "update"

    def keep_state(self, stream: DataFrame) -> DataFrame:
        labels = broadcast_if_small(build_nutrient_dimension(self.dump["nutrient"]))
        return aggregate_first_amounts(
            normalize_nulls(stream)
            .join(labels, "nutrient_id", "left")
            .fillna("", ["nutrient_col"])
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.upsert(
            "cells",
            scale_amounts(*self._with_its_foods(batch)),
            ["fdc_id", "nutrient_col"],
        )

    def result(self) -> DataFrame:
        return self.keyed("cells").read()


class CorrectionStream(StreamJob):
    """Merges incoming measurement corrections into the ``measurements`` table.

    ``initial`` seeds the table on the first run only. Invalid changes go to the ``quarantine`` table.
    """

    def __init__(self, spark: SparkSession, folder: str, initial: DataFrame):
        super().__init__(spark, folder)
        if not KeyedTable.exists(spark, self.path("measurements")):
            MEASUREMENT_FEED.store(initial, self.path("measurements"))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        MEASUREMENT_FEED.merge(
            self.writable("measurements"),
            batch,
            self.batch_path("quarantine", batch_id),
        )

    def result(self) -> DataFrame:
        return live_rows(self.keyed("measurements").read())

    def quarantined(self) -> DataFrame:
        """Return the invalid changes and their rejection reasons, deduplicated across redeliveries."""
        return self.appended("quarantine").distinct()
