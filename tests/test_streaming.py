"""Tests that streaming jobs match the batch results after crashing mid-run and resuming from a checkpoint."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from larder.plans.stores import build_stored_explorer
from larder.plans.updates import MERGED_MEASUREMENT_COLUMNS
from larder.sources.dump import Dump
from larder.sources.tables import read_table, table_path
from larder.streaming.ingest import IngestStream
from larder.streaming.measurements import (
    CorrectionStream,
    CounterStream,
    FirstMeasurementStream,
    StandardizeStream,
)
from larder.streaming.searches import AnswerStream, TrendStream
from tests.comparison import assert_same_rows, run_reference_query, collect_sorted_rows


@pytest.fixture
def run_with_crash(spark, awkward_dir, tmp_path):
    """Return a function that streams a table in random order as three micro-batches.

    The job crashes after writing the second micro-batch but before committing it, so the restart replays it.
    """

    def run(table_name, job_class, *job_args):
        class CrashingJob(job_class):
            def write_batch(self, batch, batch_id):
                super().write_batch(batch, batch_id)
                assert not self.result().isEmpty()
                if batch_id == 1:
                    raise RuntimeError("crash before the progress is saved")

        arrow_table = pq.read_table(table_path(awkward_dir, table_name))
        shuffled_indices = random.Random(0).sample(
            range(len(arrow_table)), len(arrow_table)
        )
        (tmp_path / "inbox").mkdir()
        for part in range(3):
            pq.write_table(
                arrow_table.take(shuffled_indices[part::3]),
                tmp_path / "inbox" / f"{part}.parquet",
            )
        reader = spark.readStream.schema(
            read_table(spark, awkward_dir, table_name).schema
        )
        stream_df = reader.option("maxFilesPerTrigger", 1).parquet(
            str(tmp_path / "inbox")
        )
        with pytest.raises(StreamingQueryException, match="crash before"):
            CrashingJob(spark, str(tmp_path / "job"), *job_args).start(
                stream_df
            ).awaitTermination()
        job = job_class(spark, str(tmp_path / "job"), *job_args)
        query = job.start(stream_df)
        query.awaitTermination()
        assert [progress.batchId for progress in query.recentProgress] == [1, 2]
        assert all(
            "rocksdbSstFileSize" in state.customMetrics
            for state in query.lastProgress.stateOperators
        )
        return job

    return run


@pytest.fixture
def as_if_dump_were_large(configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr("larder.streaming.measurements.LARGE_BATCH_SHARE", 1e9)


def load_distinct_requests(data_dir):
    raw_requests = pq.read_table(table_path(data_dir, "search_request")).to_pylist()
    return {row["request_id"]: row for row in raw_requests}.values()


def test_standardize_stream_matches_batch(spark, awkward_dir, run_with_crash):
    result_df = run_with_crash(
        "food_nutrient", StandardizeStream, Dump.from_parquet(spark, awkward_dir)
    ).result()
    assert_same_rows(
        result_df,
        run_reference_query("long_table", awkward_dir).select(result_df.columns),
    )


def test_counter_stream_matches_batch(
    spark, awkward_dir, as_if_dump_were_large, run_with_crash
):
    job = run_with_crash(
        "food_nutrient", CounterStream, Dump.from_parquet(spark, awkward_dir)
    )
    assert_same_rows(job.result(), run_reference_query("counters_by_type", awkward_dir))


def test_first_measurement_stream_matches_batch(
    spark, awkward_dir, as_if_dump_were_large, run_with_crash
):
    job = run_with_crash(
        "food_nutrient", FirstMeasurementStream, Dump.from_parquet(spark, awkward_dir)
    )
    assert_same_rows(
        job.result(), run_reference_query("first_measurements", awkward_dir)
    )


def test_state_store_does_not_track_total_row_count(spark, awkward_dir, tmp_path):
    source_df = read_table(spark, awkward_dir, "food_nutrient")
    source_df.write.parquet(str(tmp_path / "inbox"))
    job = FirstMeasurementStream(
        spark, str(tmp_path / "job"), Dump.from_parquet(spark, awkward_dir)
    )
    query = job.start(
        spark.readStream.schema(source_df.schema).parquet(str(tmp_path / "inbox"))
    )
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert state.numRowsTotal <= 0 < state.numRowsUpdated


def test_correction_stream_matches_batch(spark, awkward_dir, run_with_crash):
    job = run_with_crash(
        "food_nutrient_change",
        CorrectionStream,
        read_table(spark, awkward_dir, "food_nutrient"),
    )
    merged_df = job.result().select(*MERGED_MEASUREMENT_COLUMNS)
    assert_same_rows(
        merged_df, run_reference_query("merge_measurement_changes", awkward_dir)
    )
    assert {row.reason for row in job.quarantined().collect()} == {
        "no_fdc_id",
        "no_nutrient_id",
        "unknown_change_type",
    }


def test_ingest_stream_matches_batch(spark, awkward_dir, run_with_crash):
    dump_file_df = read_table(spark, awkward_dir, "dump_file")
    job = run_with_crash("dump_record", IngestStream, dump_file_df)
    assert_same_rows(
        job.appended("quarantine"), run_reference_query("dump_rejects", awkward_dir)
    )
    assert_same_rows(
        job.appended("food_nutrient").drop("file_name"),
        run_reference_query("read_measurement_files", awkward_dir),
    )
    assert_same_rows(
        job.appended("branded_food").drop("file_name"),
        run_reference_query("read_branded_files", awkward_dir),
    )
    records_by_file = (
        read_table(spark, awkward_dir, "dump_record")
        .join(dump_file_df, "file_id")
        .groupBy("dump_name", "file_name")
    )
    assert collect_sorted_rows(
        job.result(), "dump_name", "file_name", "n_records"
    ) == collect_sorted_rows(records_by_file.count())


def test_answer_stream_matches_batch(spark, awkward_dir, run_with_crash):
    job = run_with_crash(
        "search_request",
        AnswerStream,
        build_stored_explorer(spark, awkward_dir, index=True).index,
    )
    hits = run_reference_query("search_pages", awkward_dir).to_pylist()
    assert collect_sorted_rows(job.result().drop("rank")) == sorted(
        (request["request_id"], hit["page_no"], hit["position"], hit["fdc_id"])
        for request in load_distinct_requests(awkward_dir)
        for hit in hits
        if (hit["query_text"], hit["page_no"])
        == (request["query_text"], max(request["page_no"] or 1, 1))
    )


def test_trend_stream_matches_batch(awkward_dir, run_with_crash):
    request_counts = Counter()
    click_counts = Counter()
    pagination_counts = Counter()
    for request in load_distinct_requests(awkward_dir):
        if tokens := (request["query_text"] or "").lower().split():
            key = (request["requested_at"].date(), " ".join(tokens))
            request_counts[key] += 1
            click_counts[key] += request["selected_fdc_id"] is not None
            pagination_counts[key] += (request["page_no"] or 0) > 1
    job = run_with_crash("search_request", TrendStream)
    assert collect_sorted_rows(job.result()) == sorted(
        (*key, request_counts[key], click_counts[key], pagination_counts[key])
        for key in request_counts
    )
