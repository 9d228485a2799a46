"""Tests for CSV and Parquet I/O, keyed tables and the shared scratch directory."""

import csv
import gzip
import math
import random
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import Observation

from larder import workspace
from larder.operators.partitioning import stored_bytes
from larder.operators.ranking import with_position
from larder.sources import csv_lines, files, keyed_table
from larder.sources.csv_files import CsvTable, csv_scan, csv_sink, scan_export
from larder.sources.keyed_table import KeyedTable
from larder.sources.tables import parquet_scan, parquet_sink, create_small_table
from tests.awkward_data import EDGE_CASE_TEXTS
from tests.comparison import (
    count_candidate_files,
    get_physical_plan,
    collect_sorted_rows,
)

COLUMN_TYPES = {"id": "bigint", "text": "string"}


def generate_adversarial_texts(n):
    """Return the edge-case strings plus `n` random strings of characters that CSV parsers treat specially."""
    rng = random.Random(0)
    return EDGE_CASE_TEXTS + [
        "".join(rng.choices('"",,\n\r\\ \t#aé🍓\0\x85', k=rng.randint(1, 8)))
        for _ in range(n)
    ]


def write_csv(path, rows, **options):
    with open(path, "w", newline="", encoding=options.pop("encoding", "utf-8")) as file:
        csv.writer(file, **options).writerows(rows)
    return str(path)


def read_in_file_order(spark, path):
    df = CsvTable.open(spark, path).load(COLUMN_TYPES, "place").rows
    return [tuple(row[:-1]) for row in df.orderBy("place").collect()]


def test_csv_export_round_trips_edge_case_strings_and_numbers(spark, tmp_path):
    texts = [*generate_adversarial_texts(3000), None]
    values = [
        (math.inf, 0.1 + 0.2, 5e-324, -1e22, None)[i % 5] for i in range(len(texts) - 1)
    ] + [None]
    df = create_small_table(spark, first=texts, value=values, last=texts)
    assert csv_sink(df, str(tmp_path / "out"))["n_rows"] == len(texts)
    assert collect_sorted_rows(
        scan_export(spark, str(tmp_path / "out"), dict(df.dtypes))
    ) == collect_sorted_rows(df)


def test_csv_scan_resolves_columns_by_name(spark, tmp_path):
    rows = [
        ["text", "ID", "id", "id"],
        ["NA", "1", "301.0", "9"],
        ["007"],
        ["", "", "x", ""],
    ]
    result_df = csv_scan(
        spark, write_csv(tmp_path / "t.csv", rows), {**COLUMN_TYPES, "absent": "double"}
    )
    assert collect_sorted_rows(result_df) == [
        (None, None, None),
        (None, "007", None),
        (301, "NA", None),
    ]


@pytest.mark.parametrize("split_bytes", [2**27, 700])
@pytest.mark.parametrize("line_end, encoding", [("\n", "utf-8"), ("\r\n", "utf-8-sig")])
def test_reads_multiline_records_across_splits(
    spark, tmp_path, configure, split_bytes, line_end, encoding
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    rows = list(
        enumerate([*generate_adversarial_texts(300), "many\nlines" * 200, "last"])
    )
    options = {
        "lineterminator": line_end,
        "encoding": encoding,
        "quoting": csv.QUOTE_STRINGS,
    }
    path = write_csv(tmp_path / "t.csv", [["id", "text", "un,used"], *rows], **options)
    assert read_in_file_order(spark, path) == rows


def test_large_file_is_split_across_tasks(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 700})
    rows = [(i, f'row, "{i}"') for i in range(400)]
    path = write_csv(tmp_path / "t.csv", [COLUMN_TYPES, *rows])
    with open(path, "a") as file:
        file.write('400,12" pizza\n')
    assert len(csv_scan(spark, path, COLUMN_TYPES).inputFiles()) > 5
    assert read_in_file_order(spark, path) == [*rows, (400, '12" pizza')]


def reference_parse_csv(body, n_columns=2):
    """Parse a CSV body one character at a time, as a reference for the Spark reader.

    Return the accepted rows and the rejected records, the latter as (line_no, reason, record_text).
    """

    def parse_record(offset):
        fields, state = [""], "start"
        for end in range(offset, len(body) + 1):
            character = body[end : end + 1]
            if state == "quoted" and character:
                state, fields[-1] = (
                    ("closed", fields[-1])
                    if character == '"'
                    else (state, fields[-1] + character)
                )
            elif character in ("", "\n"):
                return None if state == "quoted" else (fields, end)
            elif body[end : end + 2] in ("\r", "\r\n"):
                continue
            elif character == ",":
                fields, state = [*fields, ""], "start"
            elif character == '"' and state != "plain":
                state, fields[-1] = "quoted", fields[-1] + '"' * (state == "closed")
            elif state == "closed":
                return None
            else:
                state, fields[-1] = "plain", fields[-1] + character

    offset, accepted, rejected = 0, [], []
    while offset < len(body):
        fields, end = parse_record(offset) or (None, (body + "\n").index("\n", offset))
        line_no, text, offset = (
            body.count("\n", 0, offset) + 2,
            body[offset:end].removesuffix("\r"),
            end + 1,
        )
        if fields is None or len(fields) > n_columns:
            rejected.append(
                (line_no, "too_many_fields" if fields else "broken_quoting", text)
            )
        elif text:
            accepted.append(
                tuple(
                    field or None for field in fields + [""] * (n_columns - len(fields))
                )
            )
    return accepted, rejected


# Synthetic malformed CSV files, as (header, body, expected accepted count, expected rejected count).
MALFORMED_CSV_CASES = {
    "quoted return": ("id,text\n", '1,"a\rb"\n' * 40, 40, 0),
    "windows records": ("id,text\n", "1,x\r\n" * 40, 40, 0),
    "windows header": ("id,text\r\n", "1,x\n" * 40, 40, 0),
    "stray quotes": (
        "id,text\n",
        '1,12" pizza\n2,plain\n3,pie 9"\n4,"a\nb"\n' * 10,
        40,
        0,
    ),
    "unclosed quote": ("id,text\n", '1,x\n2,"cut sh\n' + "3,y\n" * 40, 41, 1),
    "closed by a later record": (
        "id,text\n",
        '2,"cut sh\n' + "3,y\n" * 40 + '4,"z"\n5,a,b',
        41,
        2,
    ),
}


@pytest.mark.parametrize("split_bytes", [2**27, 50])
@pytest.mark.parametrize("name", MALFORMED_CSV_CASES)
def test_malformed_csv_parsing_is_independent_of_split_size(
    spark, tmp_path, configure, name, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    header, body, *expected_counts = MALFORMED_CSV_CASES[name]
    (tmp_path / "t.csv").write_bytes((header + body).encode())
    loaded = CsvTable.open(spark, str(tmp_path / "t.csv")).load(
        dict.fromkeys(COLUMN_TYPES, "string"), "place"
    )
    assert [loaded.n_loaded, loaded.n_rejected] == expected_counts
    accepted = [
        row[1:] for row in collect_sorted_rows(loaded.rows, "place", *COLUMN_TYPES)
    ]
    assert (
        accepted,
        collect_sorted_rows(loaded.rejects.drop("part")),
    ) == reference_parse_csv(body)


@pytest.mark.parametrize(
    "split_bytes, batch_rows, n_characters",
    [(2**27, 7, 30_000), (400, 3, 5000), (9, 100, 200)],
)
def test_fuzzed_csv_matches_reference_parser(
    spark, tmp_path, configure, split_bytes, batch_rows, n_characters
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
        }
    )
    body = "".join(
        random.Random(1).choices('"\n,a\ré', [5, 8, 2, 3, 1, 1], k=n_characters)
    )
    (tmp_path / "t.csv").write_bytes(f"id,text\n{body}".encode())
    loaded = CsvTable.open(spark, str(tmp_path / "t.csv")).load(
        dict.fromkeys(COLUMN_TYPES, "string"), "place"
    )
    accepted = [
        row[1:] for row in collect_sorted_rows(loaded.rows, "place", *COLUMN_TYPES)
    ]
    assert (
        accepted,
        collect_sorted_rows(loaded.rejects.drop("part")),
    ) == reference_parse_csv(body)


def test_read_is_retried_when_splits_change_between_scans(
    spark, tmp_path, configure, monkeypatch
):
    def resize_splits_and_chain(*args, original_chain=csv_lines._chain):
        configure({"spark.sql.files.maxPartitionBytes": 300})
        return original_chain(*args)

    configure({"spark.sql.files.maxPartitionBytes": 200})
    monkeypatch.setattr(csv_lines, "_chain", resize_splits_and_chain)
    rows = [(i, "two\nlines") for i in range(50)]
    assert (
        read_in_file_order(spark, write_csv(tmp_path / "t.csv", [COLUMN_TYPES, *rows]))
        == rows
    )


def test_csv_scan_reports_first_malformed_record(spark, tmp_path):
    (tmp_path / "t.csv").write_text('id,text\n1,x\n2,"cut\n3,y\n')
    with pytest.raises(ValueError, match="t.csv, line 3: broken_quoting"):
        csv_scan(spark, str(tmp_path / "t.csv"), COLUMN_TYPES)


def test_malformed_header_rejects_all_records_and_unterminated_header_raises(
    spark, tmp_path
):
    (tmp_path / "broken.csv").write_text('id,"text\n1,x\n2,y"\n')
    rejected_df = (
        CsvTable.open(spark, str(tmp_path / "broken.csv")).load(COLUMN_TYPES).rejects
    )
    assert collect_sorted_rows(rejected_df, "line_no", "reason") == [
        (2, "too_many_fields"),
        (3, "too_many_fields"),
    ]
    (tmp_path / "endless.csv").write_text("id,text\r" + "1,x\r" * 2**21)
    with pytest.raises(ValueError, match="does not end"):
        CsvTable.open(spark, str(tmp_path / "endless.csv"))


def test_empty_file_returns_no_rows(spark, tmp_path):
    (tmp_path / "t.csv").touch()
    assert read_in_file_order(spark, str(tmp_path / "t.csv")) == []


def test_part_files_require_matching_headers(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        write_csv(
            tmp_path / name,
            [COLUMN_TYPES, (1, name)],
            encoding="utf-8-sig",
            quoting=csv.QUOTE_ALL,
        )
    assert read_in_file_order(spark, str(tmp_path)) == [(1, "a.csv"), (1, "b.csv")]
    write_csv(tmp_path / "c.csv", [("text", "id"), ("c", 2)])
    with pytest.raises(ValueError, match="header of .*c.csv differs"):
        read_in_file_order(spark, str(tmp_path))


@pytest.mark.parametrize("max_inspected", [1, 1000])
def test_reads_plain_and_compressed_part_files_in_name_order(
    spark, tmp_path, monkeypatch, max_inspected
):
    monkeypatch.setattr(files, "MAX_INSPECTED_FILES", max_inspected)
    (tmp_path / "a 1.csv.gz").write_bytes(gzip.compress(b"id,text\n" + b"1,x\n" * 500))
    (tmp_path / "b+2%.csv").write_text("id,text\n" + "2,y\n" * 900)
    (tmp_path / "c.csv").write_text("id,text\n3,z")
    assert read_in_file_order(spark, str(tmp_path)) == [(1, "x")] * 500 + [
        (2, "y")
    ] * 900 + [(3, "z")]


def test_parquet_scan_prunes_columns(spark, tmp_path):
    assert (
        parquet_sink(
            create_small_table(spark, a=[1, 2], b=["x", "y"]), str(tmp_path / "t")
        )
        == 2
    )
    assert "ReadSchema: struct<b:string>" in get_physical_plan(
        parquet_scan(spark, str(tmp_path / "t"), ["b", "absent"])
    )


@pytest.mark.parametrize("sink", [csv_sink, parquet_sink])
def test_sink_overwrites_existing_table_but_not_unrelated_files(spark, tmp_path, sink):
    for _ in range(2):
        sink(spark.range(3), str(tmp_path / "table"))
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            sink(spark.range(3), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_sink_detects_unrelated_file_among_many_part_files(spark, tmp_path):
    for name in (*(f"part-{part_index}" for part_index in range(5000)), "thesis.txt"):
        (tmp_path / name).touch()
    with pytest.raises(FileExistsError, match="thesis.txt"):
        parquet_sink(spark.range(3), str(tmp_path))


def test_key_lookup_uses_predicate_pushdown_and_data_skipping(
    spark, tmp_path, as_if_large
):
    source_df = spark.range(9000).selectExpr(
        "IF(id % 3 = 0, 500, id * 7 % 1000) AS key", "id"
    )
    table = KeyedTable.create(
        source_df, str(tmp_path / "table"), ["key"], ["key", "id"]
    )
    assert (
        1
        <= count_candidate_files(table.folder, "key", 17)
        <= 2
        < count_candidate_files(table.folder, "key", 500)
    )
    filtered_df = table.read(only=create_small_table(spark, key=[17, 18]))
    assert "In(key, [17,18])" in get_physical_plan(filtered_df)
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        source_df.filter("key IN (17, 18)")
    )


def test_cleanup_deletes_only_superseded_layers_owned_by_current_process(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable.create(spark.range(3), str(tmp_path / "table"), ["id"])
    table.rewrite(spark.range(4))
    monkeypatch.setattr(files, "_own_folders", {})
    for n_rows in (5, 6, 7):
        table.rewrite(spark.range(n_rows))
    (previous_process_layer,) = table.free_superseded()
    assert spark.read.parquet(previous_process_layer).count() == 4
    assert len(list((tmp_path / "table" / "_layers").iterdir())) == 2
    assert KeyedTable.open(spark, table.folder).count() == table.read().count() == 7


@pytest.mark.parametrize("n_base_rows", [0, 400])
def test_keyed_table_matches_in_memory_model_across_compactions(
    spark, tmp_path, monkeypatch, n_base_rows
):
    monkeypatch.setattr(keyed_table, "MAX_PATCHES", 3)
    table_dir = str(tmp_path / "table")
    rng = random.Random(0)
    table = KeyedTable.create(
        spark.range(n_base_rows).selectExpr("id div 2 AS key", "id AS value"),
        table_dir,
        ["key"],
    )
    initial_snapshot_df, expected = table.read(), [
        (i // 2, i) for i in range(n_base_rows)
    ]
    for step in range(5):
        upsert_keys, delete_keys = rng.choices(range(8), k=4), rng.sample(range(8), 3)
        table.replace(
            create_small_table(spark, value=[step] * 4, key=upsert_keys),
            create_small_table(spark, key=delete_keys),
            step=step,
        )
        expected = [
            row for row in expected if row[0] not in upsert_keys + delete_keys
        ] + [(key, step) for key in upsert_keys]
        reopened = KeyedTable.open(spark, table_dir)
        assert (collect_sorted_rows(reopened.read()), reopened.properties) == (
            sorted(expected),
            {"step": step},
        )
    assert collect_sorted_rows(
        table.read(only=create_small_table(spark, key=range(12)))
    ) == sorted(row for row in expected if row[0] < 12)
    assert initial_snapshot_df.count() == n_base_rows


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable.create(spark.range(3), str(tmp_path / "table"), ["id"])
    with pytest.raises(Exception, match="stopped"):
        table.replace(spark.range(9).filter("id < 8 OR raise_error('stopped')"))
    table = KeyedTable.open(spark, table.folder)
    table.replace(spark.range(5, 6))
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,), (5,)]


def test_task_retries_do_not_drop_or_duplicate_rows(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost executor")

    flaky_df = spark.range(3000, numPartitions=3).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    assert (
        parquet_sink(flaky_df, str(tmp_path / "t"))
        == spark.read.parquet(str(tmp_path / "t")).count()
        == 3000
    )
    assert collect_sorted_rows(
        with_position(flaky_df, [], ["id"]), "id", "position"
    ) == [(i, i + 1) for i in range(3000)]


def test_metrics_are_recomputed_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr(workspace, "_OBSERVATION_WAIT_SECONDS", 0)
    assert workspace.measured(spark.range(4), lambda df: "unseen", total="sum(id)") == (
        "unseen",
        {"total": 6},
    )


def test_required_private_pyspark_apis_exist(spark):
    observation = Observation()
    df = spark.range(4).observe(observation, *workspace.aliased_columns(n="count(*)"))
    assert hasattr(
        observation, "_jo"
    ), "workspace.measured waits through Observation._jo, which PySpark has dropped"
    assert not observation._jo.future().isCompleted()
    assert hasattr(
        df, "_jdf"
    ), "partitioning.stored_bytes reads DataFrame._jdf, which PySpark has dropped"
    assert stored_bytes(df) == 32


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = workspace.materialize(spark.range(3), "kept")
    with workspace.scratch_scope(spark):
        (scoped_df,) = workspace.run_concurrently(
            spark, lambda: workspace.materialize(spark.range(3), "brief")
        )
        assert scoped_df.count() == 3
    assert outer_df.count() == 3
    assert not any(files.exists(spark, path) for path in scoped_df.inputFiles())


def make_stub_session(master, conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_tables_use_shared_directory(spark):
    assert workspace.new_scratch_path(spark, "x").startswith(
        workspace.get_shared_dir(spark)
    )
    assert (
        workspace.get_shared_dir(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(make_stub_session("yarn", {}))
