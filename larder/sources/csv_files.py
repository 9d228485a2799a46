"""Readers and writers for CSV files with a header that round-trip any text losslessly.

A path is either a single file or a directory of part files that share a header and are ordered by name.
"""

from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple, TypeVar

from pyspark.errors import PythonException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from larder.functions.csv_records import (
    extract_header_names,
    parse_header,
    split_raw_fields,
    unquote,
    strip_trailing_cr,
)
from larder.functions.sql import (
    array_literal,
    case_when,
    literal,
    aliased_columns,
    quoted,
)
from larder.operators.columns import coerce_types
from larder.operators.joins import skew_join
from larder.operators.partitioning import stored_bytes
from larder.schema import Columns
from larder.sources import files
from larder.sources.csv_lines import (
    SPLITS_CHANGED_MESSAGE,
    merge_record_fragments,
    read_record_texts,
)
from larder.workspace import materialize, materialize_densely, measured

T = TypeVar("T")

# RFC 4180: quotes are escaped by doubling, backslashes are literal and surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FIELD_TYPES = {
    "string": StringType(),
    "double": DoubleType(),
    "bigint": LongType(),
    "int": IntegerType(),
}
# A record's sort key is its part number followed by this many bits for its line number.
_LINE_BITS = 40
_MAX_HEADER_BYTES = 2**22
_MAX_ATTEMPTS = 4
# Tables whose stored input is smaller than this are exported uncompressed.
PLAIN_TEXT_BYTES = 2**22
# A row's sort key in an export: the writing task's partition ID, then 33 bits for its row number in that task.
EXPORT_ORDER_EXPR = "monotonically_increasing_id()"


def csv_sink(df: DataFrame, path: str, **aggregates: str) -> dict:
    """Overwrite ``path`` with ``df`` as CSV. Returns ``n_rows`` and any additional SQL ``aggregates``.

    Part files are gzipped unless the table is small, since CSV repeats on every row values that Parquet stores once.
    """
    compression = "none" if stored_bytes(df) < PLAIN_TEXT_BYTES else "gzip"

    def write(output_df: DataFrame) -> None:
        writer = output_df.write.options(
            **_CSV_OPTIONS, emptyValue="", lineSep="\n", maxRecordsPerFile=0
        )
        writer.csv(path, mode="overwrite", compression=compression)

    files.require_replaceable(df.sparkSession, path)
    return measured(df, write, n_rows="count(*)", **aggregates)[1]


def scan_export(
    spark: SparkSession, path: str, types: Columns, place_column: str | None = None
) -> DataFrame:
    """Read a ``csv_sink`` export with the given types. It needs no validation, and each part file fits one task.

    ``place_column`` adds each row's ``EXPORT_ORDER_EXPR`` value. Raises ``FileNotFoundError`` if the path is missing.
    """
    _require_file(spark, path)
    schema = StructType(
        [
            StructField(name, _FIELD_TYPES[data_type])
            for name, data_type in types.items()
        ]
    )
    # Setting lineSep explicitly stops the parser from normalizing line breaks inside quotes.
    df = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .csv(path, multiLine=True, lineSep="\n", enforceSchema=False)
    )
    if not place_column:
        return df
    # One task reads a whole part file, but its row IDs continue from any part files it read earlier.
    part_number_expr = (
        r"bigint(regexp_extract(_metadata.file_name, r'^part-(\d+)', 1)) AS _part"
    )
    numbered = materialize_densely(
        df.selectExpr("*", part_number_expr, "monotonically_increasing_id() AS _row"),
        "export",
    )
    part_offsets = materialize(
        numbered.groupBy("_part").agg(*aliased_columns(_first_row="min(_row)")),
        "export-parts",
    )
    with_offsets = skew_join(
        numbered, part_offsets, ["_part"], "inner", spread_by="_row"
    )
    return with_offsets.selectExpr(
        *map(quoted, types),
        f"shiftleft(_part, 33) + _row - _first_row AS {place_column}",
    )


class LoadedCsv(NamedTuple):
    """The valid records of a raw file, and the ``rejects`` as (part, line_no, reason, record_text)."""

    rows: DataFrame
    rejects: DataFrame
    n_loaded: int
    n_rejected: int


@dataclass(frozen=True)
class CsvTable:
    """Raw CSV files and their parsed header. A header with malformed quoting yields no columns."""

    spark: SparkSession
    path: str
    parts: list[files.DataFile]
    header: list[str]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "CsvTable":
        """List the files and read the header. Raises ``FileNotFoundError`` if the path is missing."""
        _require_file(spark, path)
        parts = files.list_data_files(spark, path)
        first_nonempty = next((part for part in parts if part.size), None)
        return cls(
            spark,
            path,
            parts,
            (
                parse_header(_read_first_line(spark, first_nonempty.path))
                if first_nonempty
                else []
            ),
        )

    def load(self, types: Columns, order_column: str | None = None) -> LoadedCsv:
        """Parse the files once into a scratch table. The result does not depend on file size or input splits.

        Columns are resolved by header name. Missing columns, empty strings and unparseable numbers become null,
        and empty records are skipped. A record is rejected for ``broken_quoting`` or ``too_many_fields``.
        ``order_column`` adds a sort key that increases with a record's position in the files.
        """
        metric_exprs = {
            "n_loaded": "count_if(_outcome IS NULL)",
            "n_rejected": "count_if(_outcome <> 'piece')",
            "n_pieces": "count_if(_outcome = 'piece')",
            "odd_part": "min(IF(_outcome = 'other_header', _record.part, NULL))",
        }

        def parse(records: DataFrame) -> tuple[DataFrame, dict]:
            write = partial(materialize_densely, purpose="csv-records")
            return measured(self._parsed(records, types), write, **metric_exprs)

        results = [self._with_records(parse)]
        parsed, metrics = results[0]
        if metrics["odd_part"] is not None:
            raise ValueError(
                f"The header of {self.parts[metrics['odd_part']].path} differs from the first part's"
            )
        if metrics["n_pieces"]:
            results.append(
                parse(
                    merge_record_fragments(
                        parsed.filter("_outcome = 'piece'").select("_record.*")
                    )
                )
            )
        parsed = reduce(DataFrame.union, (df for df, _ in results))
        order_exprs = [f"_place AS {order_column}"] if order_column else []
        reject_exprs = (
            "_record.part",
            "_record.line_no",
            "_outcome AS reason",
            "_record.text AS record_text",
        )
        n_loaded, n_rejected = (
            sum(metrics[name] for _, metrics in results)
            for name in ("n_loaded", "n_rejected")
        )
        return LoadedCsv(
            parsed.filter("_outcome IS NULL").selectExpr(
                *map(quoted, types), *order_exprs
            ),
            parsed.filter("_outcome <> 'piece'" if n_rejected else "false").selectExpr(
                *reject_exprs
            ),
            n_loaded,
            n_rejected,
        )

    def _with_records(self, action: Callable[[DataFrame], T]) -> T:
        """Run ``action`` on the raw records, retrying if the splits change. Spark sizes them by executor count."""
        for attempts_left in reversed(range(_MAX_ATTEMPTS)):
            try:
                return action(read_record_texts(self.spark, self.path, self.parts))
            except PythonException as error:
                if SPLITS_CHANGED_MESSAGE not in str(error) or not attempts_left:
                    raise

    def _parsed(self, records: DataFrame, types: Columns) -> DataFrame:
        """Parse records into typed columns. Invalid rows and fragments get an ``_outcome`` and keep their ``_record``."""
        is_header = (
            f"{extract_header_names('text')} = {array_literal(self.header, 'string')}"
        )
        text_expr = f"IF(crossing IS NULL, {strip_trailing_cr('text')}, text) AS text"
        split_records = (
            records.selectExpr("part", "line_no", text_expr, "crossing")
            .filter(
                f"crossing IS NOT NULL OR IF(line_no = 1, NOT ({is_header}), text <> '')"
            )
            .selectExpr("*", f"{split_raw_fields('text', lenient=True)} AS fields")
        )
        outcomes = {
            "crossing IS NOT NULL": "piece",
            "line_no = 1": "other_header",
            "fields IS NULL": "broken_quoting",
            f"size(fields) > {len(self.header)}": "too_many_fields",
        }
        outcome_expr = case_when(
            {condition: literal(name) for condition, name in outcomes.items()}
        )
        column_indexes = {
            name: self.header.index(name) for name in types if name in self.header
        }
        value_exprs = {
            name: (
                unquote(f"get(fields, {column_indexes[name]})")
                if name in column_indexes
                else "string(NULL)"
            )
            for name in types
        }
        metadata_columns = aliased_columns(
            _place=f"shiftleft(part, {_LINE_BITS}) + line_no",
            _outcome=outcome_expr,
            _record=f"IF({outcome_expr} IS NULL, NULL, struct(part, line_no, text, crossing))",
        )
        return coerce_types(
            split_records.select(*aliased_columns(**value_exprs), *metadata_columns),
            types,
        )


def csv_scan(spark: SparkSession, path: str, types: Columns) -> DataFrame:
    """Read the given columns of a raw CSV file.

    Raises ``ValueError`` on a malformed record, which ``CsvTable.load`` would return in ``rejects`` instead.
    """
    table = CsvTable.open(spark, path)
    loaded = table.load(types)
    if loaded.n_rejected:
        first_reject = loaded.rejects.orderBy("part", "line_no").first()
        raise ValueError(
            f"{table.parts[first_reject.part].path}, line {first_reject.line_no}: {first_reject.reason}"
        )
    return loaded.rows


def _require_file(spark: SparkSession, path: str) -> None:
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no CSV file {path}")


def _read_first_line(spark: SparkSession, path: str) -> str:
    buffer = b""
    with closing(files.read_chunks(spark, path)) as chunks:
        while b"\n" not in buffer and (chunk := next(chunks, None)):
            buffer += chunk
            if len(buffer) > _MAX_HEADER_BYTES:
                raise ValueError(f"The header of {path} does not end")
    return buffer.partition(b"\n")[0].removesuffix(b"\r").decode("utf-8-sig", "replace")
