"""Stage 3: build the full-text index from the store's profiles."""

from pyspark.sql import DataFrame, SparkSession

from larder.jobs.store import PROFILES, Store
from larder.schema import DISPLAY_FIELDS, SEARCH_FIELDS
from larder.search.index import TextIndex, build_text_index, open_index, save_index
from larder.workspace import freeing_shuffles, scratch_scope


def index_profiles(
    profiles_df: DataFrame,
    display_fields: tuple[str, ...] = (*DISPLAY_FIELDS, "ingredients"),
) -> TextIndex:
    """Index the six search fields. ``search_text`` repeats four of them, which boosts names over ingredients."""
    return build_text_index(profiles_df, "fdc_id", SEARCH_FIELDS, display_fields)


def build_search_index(
    spark: SparkSession, store_dir: str, index_dir: str
) -> TextIndex:
    """Rebuild the index in ``index_dir`` from the store's profiles and return the saved index."""
    store = Store(spark, store_dir)
    with scratch_scope(spark), freeing_shuffles(spark):
        save_index(
            index_profiles(store.table(PROFILES)), index_dir, store.manifest["run_id"]
        )
    return open_index(spark, index_dir)
