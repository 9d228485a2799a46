"""Exact k-nearest-neighbour search for low-dimensional points.

Duplicate points are queried only once. A k-d tree built from a sample splits the space into regions
of similar row counts, and Spark groups the points by region. Each point first searches its own
region, which bounds its search radius, and is then shuffled only to the regions within that radius.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from larder.functions.numbers import is_finite
from larder.functions.sql import aliased_columns
from larder.operators.joins import skew_join
from larder.operators.partitioning import repartition_by_key
from larder.operators.ranking import top_k
from larder.operators.shipping import register_module_by_value
from larder.workspace import materialize, materialize_with_metrics

register_module_by_value(__name__)

POINTS_PER_REGION = 200_000
# These two cap the sample size. Once the cap is reached, regions grow larger instead of more numerous.
MAX_REGIONS, SAMPLE_PER_REGION = 2**15, 64
# Within a task, distances are computed in batches of this many query points by candidate points.
_ASKERS_PER_STEP, _POINTS_PER_CELL = 2048, 256


def find_nearest_neighbors(
    points: DataFrame, id_column: str, axes: list[str], k: int
) -> DataFrame:
    """Return (id, position, neighbor_id, distance) for each point's ``k`` nearest neighbours, breaking ties by id."""
    # Among points with identical coordinates, only the lowest k + 1 ids can appear as neighbours.
    lowest_ids = top_k(
        points.selectExpr(f"{id_column} AS id", *axes), axes, ["id"], k + 1
    )
    candidates, metrics = materialize_with_metrics(
        lowest_ids, "points", n_points="count(*)"
    )
    search = _RegionSearch(
        _build_spatial_partitions(candidates.select(*axes), metrics["n_points"]),
        axes,
        k + 1,
    )
    joined = skew_join(
        points,
        _select_nearest_candidates(candidates, search),
        axes,
        "inner",
        spread_by=id_column,
    )
    neighbors_expr = (
        f"slice(filter(nearest, other -> other.ids <> {id_column}), 1, {k})"
    )
    return joined.selectExpr(
        id_column, f"posexplode({neighbors_expr}) AS (place, other)"
    ).selectExpr(
        id_column,
        "place + 1 AS position",
        "other.ids AS neighbor_id",
        "other.distances AS distance",
    )


def _build_spatial_partitions(points: DataFrame, n_points: int) -> "_Space":
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    n_regions = min(max(4 * parallelism, n_points // POINTS_PER_REGION), MAX_REGIONS)
    sample = points.sample(
        min(1.0, n_regions * SAMPLE_PER_REGION / max(n_points, 1)), seed=0
    ).toArrow()
    return _Space.around(
        _to_coordinate_matrix(sample, points.columns), SAMPLE_PER_REGION
    )


def _select_nearest_candidates(
    candidates: DataFrame, search: "_RegionSearch"
) -> DataFrame:
    """Return each distinct point with ``nearest``, its closest candidates sorted by distance, including itself."""
    result_schema = f"{candidates.select(*search.axes).schema.toDDL()}, distances array<double>, ids array<bigint>"
    with_region = candidates.mapInArrow(
        search.locate, f"{candidates.schema.toDDL()}, region bigint"
    )
    by_region = repartition_by_key(
        materialize(with_region, "regions"), "region"
    ).groupBy("region")
    # Wrap the methods in lambdas: Spark would count "self" as an argument and pass the grouping key too.
    local_df = by_region.applyInArrow(
        lambda points: search.at_home(points), f"{result_schema}, further array<bigint>"
    )
    local_df = materialize(local_df, "nearby")
    remote_queries = local_df.selectExpr(
        *search.axes, "explode(further) AS region"
    ).groupBy("region")
    remote_df = remote_queries.cogroup(by_region).applyInArrow(
        lambda queries, points: search.among(queries, points), result_schema
    )
    results = local_df.drop("further").union(remote_df)
    finite_expr = (
        f"filter(arrays_zip(distances, ids), other -> {is_finite('other.distances')})"
    )
    nearest_expr = (
        f"slice(sort_array(flatten(collect_list({finite_expr}))), 1, {search.k})"
    )
    return materialize(
        results.groupBy(*search.axes).agg(*aliased_columns(nearest=nearest_expr)),
        "nearest",
    )


@dataclass(frozen=True)
class _Space:
    """A k-d tree. Each node is either a leaf cell id or a tuple (axis, threshold, left, right)."""

    root: int | tuple

    @classmethod
    def around(cls, points: np.ndarray, leaf_size: int) -> "_Space":
        """Build a tree by median splits on the widest axis until each cell has at most ``leaf_size`` points."""
        cell_ids = count()

        def split(subset: np.ndarray) -> int | tuple:
            if len(subset) <= leaf_size or not (extent := np.ptp(subset, axis=0)).any():
                return next(cell_ids)
            axis = int(extent.argmax())
            values = subset[:, axis]
            threshold = float(
                min(np.median(values), values[values < values.max()].max())
            )
            return (
                axis,
                threshold,
                split(subset[values <= threshold]),
                split(subset[values > threshold]),
            )

        return cls(split(points))

    def cells(
        self, points: np.ndarray, radius: np.ndarray | float = 0.0
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell id with the row indices of the points that lie in it or may be within ``radius`` of it."""
        radius = np.broadcast_to(radius, len(points))
        stack = [(self.root, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if len(rows) and isinstance(node, int):
                yield node, rows
            elif len(rows):
                axis, threshold, left, right = node
                offset = points[rows, axis] - threshold
                stack += [
                    (left, rows[offset <= radius[rows]]),
                    (right, rows[offset > -radius[rows]]),
                ]

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the cell that contains each point."""
        cell_ids = np.zeros(len(points), dtype=np.int64)
        for cell, rows in self.cells(points):
            cell_ids[rows] = cell
        return cell_ids


@dataclass(frozen=True)
class _RegionSearch:
    """The executor-side steps of the neighbour search."""

    regions: _Space
    axes: list[str]
    k: int

    def locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append each point's ``region`` id to the batches."""
        for batch in batches:
            yield batch.append_column(
                "region",
                pa.array(self.regions.home(_to_coordinate_matrix(batch, self.axes))),
            )

    def at_home(self, candidates: pa.Table) -> pa.Table:
        """Find the local neighbours of a region's distinct points, listing other regions to search in ``further``."""
        result = self.among(
            candidates.filter(candidates["position"].to_numpy() == 1), candidates
        )
        radius = (
            result["distances"]
            .combine_chunks()
            .flatten()
            .to_numpy()[self.k - 1 :: self.k]
        )
        rows_by_region = dict(
            self.regions.cells(_to_coordinate_matrix(result, self.axes), radius)
        )
        del rows_by_region[candidates["region"][0].as_py()]
        remote_regions = [[] for _ in range(len(result))]
        for region, rows in rows_by_region.items():
            for row in rows:
                remote_regions[row].append(region)
        return result.append_column(
            "further", pa.array(remote_regions, pa.list_(pa.int64()))
        )

    def among(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Find each query point's ``k`` nearest candidates, searching its own k-d tree cell and then nearby cells.

        If there are fewer than ``k`` candidates, the result is padded with infinite distances.
        """
        query_points = _to_coordinate_matrix(queries, self.axes)
        points = _to_coordinate_matrix(candidates, self.axes)
        point_ids = candidates["id"].to_numpy()
        tree = _Space.around(points, _POINTS_PER_CELL)
        rows_by_cell = dict(tree.cells(points))
        query_cells = tree.home(query_points)
        distances = np.full((len(query_points), self.k), np.inf)
        ids = np.zeros((len(query_points), self.k), dtype=np.int64)

        def search_cell(cell: int, rows: np.ndarray) -> None:
            cell_rows = rows_by_cell.get(cell, [])
            for batch in np.array_split(rows, len(rows) // _ASKERS_PER_STEP + 1):
                new_distances = np.sqrt(
                    sum(
                        (a[:, None] - b) ** 2
                        for a, b in zip(query_points[batch].T, points[cell_rows].T)
                    )
                )
                merged_ids = np.hstack(
                    [
                        ids[batch],
                        np.broadcast_to(point_ids[cell_rows], new_distances.shape),
                    ]
                )
                distances[batch], ids[batch] = _select_k_smallest(
                    np.hstack([distances[batch], new_distances]), merged_ids, self.k
                )

        for cell, rows in tree.cells(query_points):
            search_cell(cell, rows)
        for cell, rows in tree.cells(query_points, distances[:, -1]):
            search_cell(cell, rows[query_cells[rows] != cell])
        result = queries.select(self.axes).append_column(
            "distances", _to_list_array(distances)
        )
        return result.append_column("ids", _to_list_array(ids))


def _select_k_smallest(
    distances: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's ``k`` smallest distances and their ids, sorted by distance and then by id."""
    row, column = np.nonzero(
        distances <= np.partition(distances, k - 1, axis=1)[:, k - 1 : k]
    )
    order = np.lexsort((ids[row, column], distances[row, column], row))
    selected = order[
        np.searchsorted(row, np.arange(len(distances)))[:, None] + np.arange(k)
    ]
    return (
        distances[row[selected], column[selected]],
        ids[row[selected], column[selected]],
    )


def _to_coordinate_matrix(
    table: pa.Table | pa.RecordBatch, axes: list[str]
) -> np.ndarray:
    return np.column_stack([table[axis].to_numpy() for axis in axes])


def _to_list_array(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel()
    )
