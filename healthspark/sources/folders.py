"""List, read and write individual files on the executors.

Spark's built-in file sources fall short in three ways. Listings omit empty files, but an empty
latest export must be detected and rejected. Readers cannot take their paths from a DataFrame, so
they would open every stale export. Writers generate their own file names. This module uses
``pyarrow.fs`` instead, which supports local, S3, GCS, Azure and HDFS locations.
"""

import os
import posixpath
import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from healthspark.errors import InvalidArgumentError
from healthspark.sources.filesystem import Folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

# Optional table of ``subject_id`` values in the root folder, specifying which folders to list.
SUBJECT_MANIFEST = "subjects.parquet"

_FILE_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "modified_at": pa.timestamp("us")}
)
_SUBJECT_FOLDER_PATTERN = r"/subject_id=(-?\d+)(?:/|\z)"
_NAMES_PER_BATCH = 10_000
_FILES_PER_BATCH = 32


def list_subject_files(spark: SparkSession, root: str, source: str) -> DataFrame:
    """List the files in ``<root>/<source>/subject_id=<id>/`` without opening them.

    Subject folders are distributed across executors, and each task lists one folder at a time.
    ``path`` is relative to ``root`` and ``modified_at`` is in UTC.
    """
    location = Folder(spark, root).location

    def list_folders(batches: Batches) -> Batches:
        filesystem = _open_filesystem(location)
        records = (
            {"path": info.path, "modified_at": info.mtime}
            for batch in batches
            for folder in batch["path"].to_pylist()
            for info in filesystem.get_file_info(
                fs.FileSelector(folder, allow_not_found=True)
            )
            if info.is_file
        )
        return (
            pa.RecordBatch.from_pylist(page, _FILE_LISTING_SCHEMA)
            for page in _paginate(records)
        )

    return (
        _repartition_by_path(_list_subject_folders(spark, root, source))
        .mapInArrow(list_folders, "path string, modified_at timestamp_ntz")
        .select(
            F.regexp_extract("path", _SUBJECT_FOLDER_PATTERN, 1)
            .cast("bigint")
            .alias("subject_id"),
            F.lit(source).alias("source"),
            F.substring_index("path", "/", -1).alias("file_name"),
            "modified_at",
            "path",
        )
    )


def read_files(listing_df: DataFrame, root: str) -> DataFrame:
    """Read each listed file into ``content``.

    ``read_error`` is ``vanished`` if the file is missing and ``forbidden`` if access is denied.
    """
    location = Folder(listing_df.sparkSession, root).location

    def read_batches(batches: Batches) -> Batches:
        filesystem = _open_filesystem(location)
        for batch in batches:
            for start in range(0, len(batch), _FILES_PER_BATCH):
                chunk = batch.slice(start, _FILES_PER_BATCH)
                contents, errors = zip(
                    *(
                        _read_file(filesystem, path)
                        for path in chunk["path"].to_pylist()
                    )
                )
                chunk = chunk.append_column("content", pa.array(contents, pa.binary()))
                yield chunk.append_column("read_error", pa.array(errors, pa.string()))

    output_schema = f"{listing_df.schema.toDDL()}, content binary, read_error string"
    return _repartition_by_path(listing_df).mapInArrow(read_batches, output_schema)


def read_error(files_df: DataFrame) -> Column:
    """Return the error column added by ``read_files``, or null for files loaded from a table."""
    return (
        F.col("read_error")
        if "read_error" in files_df.columns
        else F.lit(None).cast("string")
    )


def write_files(df: DataFrame, root: str, order_by: Sequence[str] = ()) -> None:
    """Write one UTF-8 file per ``path``, concatenating its ``text`` values in the given order."""
    write_files_lazily(df, root, order_by).write.format("noop").mode("append").save()


def write_files_lazily(
    df: DataFrame, root: str, order_by: Sequence[str] = (), tasks: int = 1
) -> DataFrame:
    """Lazy ``write_files``: return a DataFrame of paths that writes the files on each evaluation.

    Text is streamed to a temporary file that is renamed on completion, so a lost executor leaves no
    partial file at the target path, and retries or reruns overwrite existing files. The partition
    count is the greater of ``spark.sql.shuffle.partitions`` and ``tasks``.
    """
    location = Folder(df.sparkSession, root).location

    def write_batches(batches: Batches) -> Batches:
        filesystem = _open_filesystem(location)
        by_path = groupby(_concat_texts_by_path(batches), key=itemgetter(0))
        paths = (
            _write_file(filesystem, path, map(itemgetter(1), chunks))
            for path, chunks in by_path
        )
        return (pa.record_batch({"path": page}) for page in _paginate(paths))

    sorted_df = _repartition_by_path(df, tasks).sortWithinPartitions("path", *order_by)
    return sorted_df.select("path", "text").mapInArrow(write_batches, "path string")


def _list_subject_folders(spark: SparkSession, root: str, source: str) -> DataFrame:
    """Return each subject folder's ``path``, from the manifest or a paginated local listing.

    Arrow cannot paginate remote listings, so a remote inbox requires the manifest.
    """
    root_folder = Folder(spark, root)
    if root_folder.exists(SUBJECT_MANIFEST):
        subjects_df = spark.read.parquet(f"{root_folder.location}/{SUBJECT_MANIFEST}")
        path = F.concat(F.lit(f"{source}/subject_id="), "subject_id")
        return subjects_df.select(path.alias("path")).dropna().distinct()
    if not root_folder.location.startswith("file:"):
        raise InvalidArgumentError(
            f"{root_folder.location} needs {SUBJECT_MANIFEST}, a table of subject_id"
        )
    source_folder = f"{root_folder.location.removeprefix('file:')}/{source}"

    def list_subfolders(batches: Batches) -> Batches:
        for _ in batches:
            with os.scandir(source_folder) as entries:
                paths = (
                    f"{source}/{entry.name}" for entry in entries if entry.is_dir()
                )
                yield from (
                    pa.record_batch({"path": page}) for page in _paginate(paths)
                )

    seed_df = spark.range(int(root_folder.exists(source)), numPartitions=1)
    folders_df = seed_df.mapInArrow(list_subfolders, "path string")
    return folders_df.filter(F.col("path").rlike(_SUBJECT_FOLDER_PATTERN))


def _paginate(items: Iterator) -> Iterator[list]:
    while page := list(islice(items, _NAMES_PER_BATCH)):
        yield page


def _read_file(filesystem: fs.FileSystem, path: str) -> tuple[bytes | None, str | None]:
    try:
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.read(), None
    except FileNotFoundError:
        return None, "vanished"
    except PermissionError:
        return None, "forbidden"


def _concat_texts_by_path(batches: Batches) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield each ``path`` in each batch with its consecutive ``text`` values as a single buffer."""
    for batch in batches:
        path_runs = pc.run_end_encode(batch["path"])
        texts = pa.ListArray.from_arrays(
            [0, *path_runs.run_ends.to_pylist()], batch["text"]
        )
        for path, text in zip(path_runs.values, pc.binary_join(texts, "")):
            yield path.as_py(), text.as_buffer()


def _write_file(
    filesystem: fs.SubTreeFileSystem, path: str, chunks: Iterable[pa.Buffer]
) -> str:
    if {"", ".."} & set(path.split("/")):
        raise ValueError(f"{path!r} is not a path inside {filesystem.base_path}")
    folder = posixpath.dirname(path)
    temp_path = posixpath.join(folder, f".{uuid.uuid4().hex}.draft")
    filesystem.base_fs.create_dir(posixpath.join(filesystem.base_path, folder))
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.writelines(chunks)
    filesystem.move(temp_path, path)
    return path


def _repartition_by_path(df: DataFrame, tasks: int = 1) -> DataFrame:
    # Cost is per file, not per byte. An explicit count stops AQE from coalescing small partitions.
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(shuffle_partitions, tasks), "path")


def _open_filesystem(location: str) -> fs.SubTreeFileSystem:
    """Return an Arrow file system rooted at a fully qualified Hadoop location."""
    if location.startswith("file:"):
        return fs.SubTreeFileSystem(
            location.removeprefix("file:"), fs.LocalFileSystem()
        )
    filesystem, base_path = fs.FileSystem.from_uri(
        location.replace("s3a://", "s3://", 1)
    )
    return fs.SubTreeFileSystem(base_path, filesystem)
