"""Build the store and index from a raw dump, correct, search and report on them, and run the ready-made queries."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from larder import plans
from larder.analytics.store_reports import StoreReports
from larder.explorer import Explorer
from larder.jobs.rebuild import Folders, rebuild_all
from larder.jobs.refresh_store import FEEDS, refresh_store
from larder.jobs.search_index import build_search_index
from larder.jobs.store import MATRIX_DATASETS, prepare_store
from larder.jobs.unify import unify_dump
from larder.nutrition.items import basis_panels, item_headers, nutrient_panels
from larder.schema import PER_100G
from larder.search.paging import DEFAULT_LIMIT, PAGE_SIZE
from larder.session import get_session
from larder.sources.tables import read_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A missing input ends the program with its message."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(SparkSession.getActiveSession() or get_session(args.master), args)
    except FileNotFoundError as error:
        raise SystemExit(f"larder: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="larder", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master; by default the one that Spark is configured with",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *positional: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name in positional:
            added.add_argument(name)
        return added

    for building in (
        command(_rebuild, "dump_dir", "root"),
        command(_unify, "dump_dir", "root"),
    ):
        building.add_argument(
            "--volume-matrix", action=argparse.BooleanOptionalAction, default=True
        )
    command(_store, "root")
    command(_index, "root")
    search = command(_search, "root", "text")
    search.add_argument("--limit", type=int, default=DEFAULT_LIMIT)
    search.add_argument("--offset", type=int, default=0)
    command(_cards, "root", "text").add_argument("--page", type=int, default=1)
    item = command(_item, "root")
    item.add_argument("fdc_id", type=int)
    command(_refresh, "root", "feed_dir")
    browse = command(_browse, "root")
    browse.add_argument("--types", nargs="+", default=["Branded", "Foundation"])
    browse.add_argument("--min-protein", type=float, default=20.0)
    top = command(_top, "root", "label")
    top.add_argument("--basis", choices=list(MATRIX_DATASETS), default=PER_100G)
    density = command(_density, "root")
    distribution = command(_distribution, "root", "label")
    correlation = command(_correlation, "root")
    correlation.add_argument("labels", nargs="*")
    query = command(_query)
    query.add_argument(
        "name",
        choices=sorted(plans.catalog()),
        metavar="name",
        help="one of %(choices)s",
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    for showing in (item, browse, top, density, distribution, correlation, query):
        showing.add_argument(
            "--rows", type=int, default=100, help="how many rows to print"
        )
    return parser


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run unify, store and index, keeping the stages that are up to date."""
    ran = rebuild_all(
        spark, args.dump_dir, Folders.under(args.root), args.volume_matrix
    )
    print(f"Rebuilt: {', '.join(ran)}" if ran else "Everything is up to date.")


def _unify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn a raw CSV dump into the long table and the matrices."""
    unify_dump(spark, args.dump_dir, Folders.under(args.root).build, args.volume_matrix)


def _store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert the output of unify to Parquet and add the profiles."""
    folders = Folders.under(args.root)
    _show(prepare_store(spark, folders.build, folders.store).datasets())


def _index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the full-text index from the store."""
    folders = Folders.under(args.root)
    print(
        f"Indexed {build_search_index(spark, folders.store, folders.index).n_documents} foods."
    )


def _search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the foods that match a text, best first."""
    _show(
        _create_explorer(spark, args).search(args.text, args.limit, args.offset),
        args.limit,
    )


def _cards(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print one page of results with captions and key nutrients."""
    _show(_create_explorer(spark, args).cards_for(args.text, args.page), PAGE_SIZE)


def _item(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the header and panels of one food."""
    rows = _create_explorer(spark, args).lookup_item(args.fdc_id)
    _show(item_headers(rows))
    _show(nutrient_panels(rows).orderBy("panel", "position"), args.rows)
    _show(basis_panels(rows).orderBy("position"), args.rows)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply food_change.parquet and food_nutrient_change.parquet of a folder to the store and the index."""
    folders = Folders.under(args.root)
    feeds = (read_table(spark, args.feed_dir, name) for name in FEEDS)
    _show(refresh_store(spark, folders.store, folders.index, *feeds).datasets())


def _browse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the foods of some types that have enough protein per 100 g."""
    _show(_create_reports(spark, args).browse(args.types, args.min_protein), args.rows)


def _top(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the foods richest in one nutrient."""
    _show(
        _create_reports(spark, args)
        .top(args.label, args.basis, args.rows)
        .orderBy("position"),
        args.rows,
    )


def _density(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the foods with the most protein per 100 kcal."""
    _show(_create_reports(spark, args).protein_density().orderBy("position"), args.rows)


def _distribution(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the quartiles of one nutrient for each food type."""
    _show(_create_reports(spark, args).distribution(args.label), args.rows)


def _correlation(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the correlations between some nutrients, or between all."""
    _show(_create_reports(spark, args).correlation(args.labels or None), args.rows)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of Parquet tables."""
    result = plans.catalog()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result, args.rows)


def _create_explorer(spark: SparkSession, args: argparse.Namespace) -> Explorer:
    folders = Folders.under(args.root)
    return Explorer(spark, folders.store, folders.index)


def _create_reports(spark: SparkSession, args: argparse.Namespace) -> StoreReports:
    return StoreReports(spark, Folders.under(args.root).store)


def _show(rows: DataFrame, n: int = 20) -> None:
    rows.show(n, truncate=False)
