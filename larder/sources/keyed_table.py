"""A merge-on-read Parquet table whose upsert and delete cost scales with the change, not the table.

Changes are scattered across a large table, so rewriting the affected files would be a full rewrite.
Instead, each update is written as a small patch, which ``read`` applies with an anti join. A JSON
state file lists the current layers and is replaced last, which makes updates atomic.
A new table is a plain Parquet folder; once updated, it must be read through this class. Concurrent
writers are not supported.

Rows are range-partitioned by key, so reading a few keys skips unrelated files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from larder.functions.sql import aliased_columns, is_in, quoted
from larder.operators.joins import fits_broadcast, skew_join, anti_join_keys
from larder.sources import files
from larder.sources.tables import parquet_sink
from larder.workspace import materialize

MAX_PATCHES = 16
# Compaction merges patches into the base layer once they exceed this fraction of its row count.
COMPACTION_THRESHOLD = 0.25
# Maximum number of values of the first key column to push down to the scan of a large table.
MAX_PUSHDOWN_KEYS = 1000


class KeyedTable:
    """A persisted table that supports upserts and deletes by key. A key may have multiple rows.

    ``state`` is the JSON-serializable metadata of one table version, sufficient to read that version later.
    """

    def __init__(self, spark: SparkSession, folder: str, state: dict):
        self.spark = spark
        self.folder = folder
        self.state = state

    @classmethod
    def create(
        cls,
        rows: DataFrame,
        folder: str,
        keys: Sequence[str],
        sort_by: Sequence[str] = (),
        turns: int = 1,
        **properties,
    ) -> "KeyedTable":
        """Create a table from ``rows`` with JSON ``properties``, overwriting any existing table in ``folder``.

        Rows are sorted by ``sort_by`` (default: ``keys``) in up to ``turns`` passes; see ``parquet_sink``.
        """
        layout = {"keys": list(keys), "sort_by": list(sort_by or keys)}
        table = cls(
            rows.sparkSession,
            folder,
            {**layout, "layers": [], "superseded": [], "properties": {}},
        )
        table._commit(
            [table._write_layer(rows, 0, turns)],
            properties,
            schema=rows.schema.jsonValue(),
        )
        return table

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "KeyedTable":
        """Open an existing table. Raises ``FileNotFoundError`` if it does not exist."""
        return cls(spark, folder, files.read_json(spark, _state_path(folder)))

    @staticmethod
    def exists(spark: SparkSession, folder: str) -> bool:
        """Return whether ``folder`` contains a committed table."""
        return files.exists(spark, _state_path(folder))

    @property
    def keys(self) -> list[str]:
        """The upsert key columns. Rows with a null key are never replaced."""
        return self.state["keys"]

    @property
    def properties(self) -> dict:
        """Custom metadata committed together with the rows."""
        return self.state["properties"]

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally filtered to the keys in ``only``. Later updates do not affect it.

        The key filter is applied before the patches, so the rest of a large table is never shuffled.
        """
        base, *patches = self.state["layers"]
        base_df = self.spark.read.schema(self._schema()).parquet(self._path(base))
        pushdown_filter = (
            "true"
            if only is None or fits_broadcast(base_df)
            else self._key_filter(only)
        )

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            if only is None:
                return rows
            return skew_join(
                rows.filter(pushdown_filter),
                only.select(*self.keys),
                self.keys,
                "semi",
                spread_by="*",
            )

        rows = filter_by_keys(base_df)
        if patches:
            unchanged_df = anti_join_keys(rows, self._patched_keys(), self.keys)
            rows = unchanged_df.unionByName(
                filter_by_keys(self._newest_patches())
                .filter("NOT _removed")
                .drop("_removed", "_layer")
            )
        return rows.to(self._schema())

    def count(self) -> int:
        """Return the current row count. Triggers a Spark job only if the table has patches."""
        base, *patches = self.state["layers"]
        return self.read().count() if patches else base["n_rows"]

    def replace(
        self,
        rows: DataFrame,
        clear: DataFrame | None = None,
        turns: int = 1,
        **properties,
    ) -> None:
        """Upsert ``rows``, replacing all existing rows with matching keys, and delete the keys in ``clear``.

        The patch is sorted in up to ``turns`` passes; see ``parquet_sink``.
        """
        patch_df = rows.to(self._schema()).selectExpr("*", "false AS _removed")
        number = self._next_number()
        if clear is not None:
            patch_df = patch_df.unionByName(
                clear.selectExpr(*self.keys, "true AS _removed"),
                allowMissingColumns=True,
            )
        layer = self._write_layer(
            patch_df.selectExpr("*", f"{number} AS _layer"), number, turns
        )
        self._commit([*self.state["layers"], layer], properties)
        if len(self.state["layers"]) > MAX_PATCHES:
            self.compact()

    def rewrite(self, rows: DataFrame, **properties) -> None:
        """Overwrite the table with ``rows``, which may be derived from it and may have a different schema."""
        self._commit(
            [self._write_layer(rows, self._next_number())],
            properties,
            schema=rows.schema.jsonValue(),
        )

    def compact(self) -> None:
        """Merge the patches into one patch, or into the base layer if they exceed ``COMPACTION_THRESHOLD``."""
        base, *patches = self.state["layers"]
        if (
            sum(patch["n_rows"] for patch in patches)
            > COMPACTION_THRESHOLD * base["n_rows"]
        ):
            self.rewrite(self.read())
        elif patches:
            self._commit(
                [base, self._write_layer(self._newest_patches(), self._next_number())],
                {},
            )

    def free_superseded(self) -> list[str]:
        """Delete superseded layers, which makes older table versions unreadable.

        Only layers written by this process are deleted. Returns the paths of the remaining superseded layers.
        """
        remaining = [
            layer
            for layer in self.state["superseded"]
            if not files.delete_owned_folder(self._path(layer))
        ]
        if remaining != self.state["superseded"]:
            self._commit(self.state["layers"], {}, superseded=remaining)
        return [self._path(layer) for layer in remaining]

    def _key_filter(self, only: DataFrame) -> str:
        key = self.keys[0]
        if dict(only.dtypes)[key] not in ("bigint", "int", "string"):
            return "true"
        values = [
            row[0]
            for row in only.select(key)
            .distinct()
            .limit(MAX_PUSHDOWN_KEYS + 1)
            .collect()
        ]
        return is_in(key, values) if len(values) <= MAX_PUSHDOWN_KEYS else "true"

    def _schema(self) -> StructType:
        return StructType.fromJson(self.state["schema"]).toNullable()

    def _patches(self) -> DataFrame:
        schema = self._schema().add("_removed", "boolean").add("_layer", "integer")
        return self.spark.read.schema(schema).parquet(
            *map(self._path, self.state["layers"][1:])
        )

    def _patched_keys(self) -> DataFrame:
        keys_df = self._patches().select(*self.keys)
        # The keys alone may be small enough to broadcast even when the full patches are not.
        return (
            keys_df
            if fits_broadcast(keys_df)
            else materialize(keys_df.distinct(), "patched-keys")
        )

    def _newest_patches(self) -> DataFrame:
        if len(self.state["layers"]) == 2:
            return self._patches()
        patches_df = self._patches().selectExpr(
            "*", f"struct({', '.join(self.keys)}) AS _key"
        )
        max_layer_df = patches_df.groupBy("_key").agg(
            *aliased_columns(_layer="max(_layer)")
        )
        latest_df = skew_join(
            patches_df, max_layer_df, ["_key", "_layer"], "semi", spread_by="*"
        )
        return latest_df.select(*map(quoted, patches_df.columns[:-1]))

    def _next_number(self) -> int:
        return self.state["layers"][-1]["number"] + 1

    def _path(self, layer: dict) -> str:
        return (
            files.join_path(self.folder, f"_layers/{layer['name']}")
            if layer["number"]
            else self.folder
        )

    def _write_layer(self, rows: DataFrame, number: int, turns: int = 1) -> dict:
        layer = {"number": number}
        if number:
            layer["name"] = files.create_owned_folder(
                self.spark, files.join_path(self.folder, "_layers")
            ).rpartition("/")[2]
        return {
            **layer,
            "n_rows": parquet_sink(
                rows, self._path(layer), self.state["sort_by"], turns
            ),
        }

    def _commit(self, layers: list[dict], properties: dict, **overrides) -> None:
        dropped = [
            layer
            for layer in self.state["layers"]
            if layer["number"] and layer not in layers
        ]
        state = {
            **self.state,
            "layers": layers,
            "superseded": self.state["superseded"] + dropped,
            **overrides,
        }
        state["properties"] = {**self.properties, **properties}
        files.write_json(self.spark, _state_path(self.folder), state)
        self.state = state


def _state_path(folder: str) -> str:
    return files.join_path(folder, "_table.json")
