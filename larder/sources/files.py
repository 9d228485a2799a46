"""Small-file I/O and directory listing on any Hadoop file system: local, HDFS or an object store."""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Inspecting a file from Python costs several Py4J calls into the JVM.
MAX_INSPECTED_FILES = 1000
_own_folders: dict[str, tuple] = {}


class DataFile(NamedTuple):
    """Metadata for a data file. ``name`` is URL-encoded, like ``_metadata.file_name`` in a scan."""

    path: str
    name: str
    size: int
    modified: int


def join_path(folder: str, name: str) -> str:
    """Join a folder path and an entry name."""
    return f"{str(folder).rstrip('/')}/{name}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_data_files(spark: SparkSession, path: str) -> list[DataFile]:
    """List the files that Spark would read from ``path`` (a file or folder), sorted by name."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path)
    data_files = []
    if len(statuses) > MAX_INSPECTED_FILES:
        files_df = spark.read.format("binaryFile").load(path)
        rows = files_df.selectExpr(
            "path", "_metadata.file_name", "length", "unix_millis(modificationTime)"
        ).collect()
        return sorted(DataFile(*row) for row in rows)
    for status in statuses:
        file_path = status.getPath()
        name = file_path.toUri().getRawPath().rpartition("/")[2]
        if not name.startswith(("_", ".")) and status.isFile():
            data_files.append(
                DataFile(
                    file_path.toString(),
                    name,
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
    return sorted(data_files)


def require_replaceable(
    spark: SparkSession, path: str, own_prefix: str = "part-"
) -> None:
    """Raise ``FileExistsError`` unless ``path`` is unused or a previous output, so a typo cannot wipe other data."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    statuses = fs.listStatus(hadoop_path)
    output_statuses = fs.listStatus(
        hadoop_path,
        spark._jvm.org.apache.hadoop.fs.GlobFilter(f"{{{own_prefix},_,.}}*"),
    )
    if len(output_statuses) < len(statuses):
        names = (status.getPath().getName() for status in statuses)
        unexpected_name = next(
            name for name in names if not name.startswith((own_prefix, "_", "."))
        )
        raise FileExistsError(
            f"{path} is not an earlier output, since it holds {unexpected_name}"
        )


def read_chunks(
    spark: SparkSession, path: str, chunk_bytes: int = 2**14
) -> Iterator[bytes]:
    """Lazily yield a file's bytes in chunks, decompressing by file extension. Stop iterating to skip the rest."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    codec = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    ).getCodec(hadoop_path)
    with closing(fs.open(hadoop_path)) as raw_stream:
        stream = codec.createInputStream(raw_stream) if codec else raw_stream
        while chunk := stream.readNBytes(chunk_bytes):
            yield bytes(chunk)


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON document."""
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no file {path}")
    return json.loads(b"".join(read_chunks(spark, path)))


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON document atomically, so readers never see a partial write."""
    fs, target_path = _get_fs_and_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(target_path.getParent(), f".draft-{uuid.uuid4().hex}")
    with closing(fs.create(temp_path)) as stream:
        stream.write(json.dumps(content, indent=2).encode())
    with suppress(Py4JJavaError):
        if fs.rename(temp_path, target_path):
            return
    # HDFS and object stores only support renaming over an existing file through the FileContext API.
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        temp_path, target_path, overwrite
    )


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted on process exit."""
    path = _make_unique_folder(spark, parent)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder in ``parent`` that is deleted when the context exits."""
    path = _make_unique_folder(spark, parent)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def create_owned_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent`` that persists unless this process explicitly deletes it."""
    path = _make_unique_folder(spark, parent)
    _own_folders[path] = _get_fs_and_path(spark, path)
    return path


def delete_owned_folder(path: str) -> bool:
    """Delete a folder if ``create_owned_folder`` created it in this process. Return whether it was owned."""
    if owned_entry := _own_folders.pop(path, None):
        fs, hadoop_path = owned_entry
        fs.delete(hadoop_path, True)
    return bool(owned_entry)


def _make_unique_folder(spark: SparkSession, parent: str) -> str:
    path = join_path(parent, f"larder-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
