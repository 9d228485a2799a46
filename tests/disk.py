"""A small test dump and helpers for inspecting the scratch and shuffle files of running jobs."""

import time
from pathlib import Path

# Synthetic CSV contents, keyed by file name.
SMALL_DUMP_FILES = {
    "food.csv": "fdc_id,description,data_type\n"
    + "".join(f"{n},pea soup {n},foundation\n" for n in range(20)),
    "nutrient.csv": "id,name,unit_name\n7,Protein,G\n8,Energy,KCAL\n",
    "food_nutrient.csv": "fdc_id,nutrient_id,amount\n,7,1\n"
    + "".join(f"{n // 2},{7 + n % 2},{n + 1}\n" for n in range(44)),
}


def write_small_dump(root: Path) -> str:
    """Write ``SMALL_DUMP_FILES`` to a new directory under ``root`` and return its path."""
    (root / "dump").mkdir()
    for name, text in SMALL_DUMP_FILES.items():
        (root / "dump" / name).write_text(text)
    return str(root / "dump")


def list_scratch_tables(shared_dir: Path) -> set[str]:
    """Return the ``purpose`` prefixes of the scratch tables currently on disk."""
    return {
        part_file.parent.name.rpartition("-")[0]
        for part_file in shared_dir.rglob("part-*")
    }


def list_shuffle_files(spark) -> set[Path]:
    """Return the shuffle files currently on disk for a local session."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).rglob("shuffle_*.data")
    }


def find_leaked_shuffle_files(spark, baseline: set[Path]) -> set[Path]:
    """Return leftover shuffle files not in ``baseline``, waiting briefly for Spark's asynchronous cleanup."""
    deadline = time.monotonic() + 5
    while (
        remaining := list_shuffle_files(spark) - baseline
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    return remaining
