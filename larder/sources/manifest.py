"""The JSON manifest that a job uses to publish its output folder.

A job invalidates the manifest before modifying any table and publishes it after writing the last one,
so a complete manifest guarantees complete output. Readers ignore tables that the manifest does not
list, even if a previous run left their files behind.
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from larder.sources import files


def manifest_path(folder: str) -> str:
    """Return the manifest path for a job's output folder."""
    return files.join_path(folder, "manifest.json")


def invalidate_manifest(spark: SparkSession, folder: str) -> None:
    """Mark the output folder as incomplete while it is being rewritten."""
    files.write_json(spark, manifest_path(folder), {"complete": False})


def publish(spark: SparkSession, folder: str, input_id: str | None, **content) -> dict:
    """Mark the output folder as complete. ``input_id`` identifies the input it was built from."""
    manifest = {
        "complete": True,
        "run_id": uuid.uuid4().hex,
        "input_id": input_id,
        "finished_at": datetime.now(UTC).isoformat(),
        **content,
    }
    files.write_json(spark, manifest_path(folder), manifest)
    return manifest


def read_manifest(spark: SparkSession, folder: str) -> dict:
    """Read the manifest of a completed job. Raises ``FileNotFoundError`` if it is missing or incomplete."""
    manifest = files.read_json(spark, manifest_path(folder))
    if not manifest["complete"]:
        raise FileNotFoundError(f"The job that writes {folder} has not finished")
    return manifest


def is_current(spark: SparkSession, folder: str, input_id: str) -> bool:
    """Return whether the folder contains complete output for ``input_id``."""
    try:
        return read_manifest(spark, folder)["input_id"] == input_id
    except FileNotFoundError:
        return False
