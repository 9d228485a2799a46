"""Streaming jobs for search requests, which can arrive days late and more than once.

Every request_id is kept in the state store without a watermark, because duplicates must be
detected no matter how late they arrive.
"""

from pyspark.sql import DataFrame, SparkSession

from larder.functions.sql import aliased_columns
from larder.functions.text import normalize_and_collapse_spaces
from larder.operators.joins import skew_join
from larder.search.index import TextIndex
from larder.search.paging import REQUESTED_PAGE, requested_pages
from larder.streaming.base import StreamJob
from larder.workspace import materialize

_MICROSECONDS_PER_DAY = 86_400_000_000
# Computed from the Unix epoch so the date is independent of the session time zone.
_UTC_DATE_EXPR = f"date_from_unix_date(int(floor(unix_micros(requested_at) / {_MICROSECONDS_PER_DAY}BD)))"


class AnswerStream(StreamJob):
    """Deduplicates requests, queries a static index and appends the result pages to the ``answers`` table."""

    def __init__(self, spark: SparkSession, folder: str, index: TextIndex):
        super().__init__(spark, folder)
        self.index = index

    def keep_state(self, stream: DataFrame) -> DataFrame:
        requests = stream.selectExpr(
            "request_id", "query_text", f"{REQUESTED_PAGE} AS page_no"
        )
        return requests.filter("query_text IS NOT NULL").dropDuplicates(["request_id"])

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        requests = materialize(batch, "requests")
        pages = requested_pages(self.index, requests)
        answers = skew_join(
            requests, pages, ["query_text", "page_no"], "inner", spread_by="request_id"
        )
        self.append(
            "answers",
            answers.select("request_id", *pages.drop("query_text").columns),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.appended("answers")


class TrendStream(StreamJob):
    """Maintains request counts per UTC day and search key in the ``trends`` table."""

    output_mode = "update"

    def keep_state(self, stream: DataFrame) -> DataFrame:
        keyed_df = stream.select(
            "*",
            *aliased_columns(
                request_day=_UTC_DATE_EXPR,
                search_key=normalize_and_collapse_spaces("query_text"),
            ),
        )
        return (
            keyed_df.filter("search_key <> ''")
            .dropDuplicates(["request_id"])
            .groupBy("request_day", "search_key")
            .agg(
                *aliased_columns(
                    n_requests="count(*)",
                    n_opened="count(selected_fdc_id)",
                    n_paged="count_if(page_no > 1)",
                )
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.upsert("trends", batch, ["request_day", "search_key"])

    def result(self) -> DataFrame:
        return self.keyed("trends").read()
