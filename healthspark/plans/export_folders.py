"""Unpack the export files table into per-subject folders and read the raw CSV data back."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthspark.schemas import Feed
from healthspark.sources.exports import export_cells
from healthspark.sources.folders import SUBJECT_MANIFEST, write_files
from healthspark.sources.inbox import FolderInbox
from healthspark.sources.store import TableStore

logger = logging.getLogger(__name__)


def unpack_exports(files_df: DataFrame, root: str) -> None:
    """Write each export to ``<root>/<source>/subject_id=<id>/<file_id>.csv``.

    Files are named by ID because, unlike a user-supplied file name, the ID is valid on any file
    system. The subject manifest is written last.
    """
    path = F.format_string("%s/subject_id=%d/%d.csv", "source", "subject_id", "file_id")
    write_files(
        files_df.select(path.alias("path"), F.col("content").alias("text")), root
    )
    files_df.select("subject_id").distinct().write.mode("append").parquet(
        f"{root}/{SUBJECT_MANIFEST}"
    )


def scan_unpacked_exports(root: str, feed: Feed, store: TableStore) -> DataFrame:
    """Return the raw cell values of every record in a feed's exports, without type casting.

    The cells are saved to ``<source>_cells``, and malformed CSV files are listed in
    ``<source>_malformed``.
    """
    file_id = F.substring_index("file_name", ".", 1).try_cast("bigint").alias("file_id")
    files_df = FolderInbox(store.spark, root).all_exports(feed)
    columns = [*feed.headers, "note"]
    cells_df = export_cells(
        files_df.select(file_id, "subject_id", "source", "content"), [feed], columns
    )
    cells_df = store.replace(f"{feed.source}_cells", cells_df)

    malformed_df = cells_df.filter(F.col("defect") == "malformed").select(
        "file_id", "subject_id"
    )
    store.replace(f"{feed.source}_malformed", malformed_df)
    logger.info(
        "malformed exports are listed in %s/%s_malformed", store.location, feed.source
    )
    return cells_df.filter("is_record").select("file_id", "subject_id", *columns)
