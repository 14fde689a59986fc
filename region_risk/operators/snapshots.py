"""Operators that select workbook snapshots by file name and size, without opening them.

Each source region delivers ``<region>_aggregated_data_up_to-<date>.xlsx``, which supersedes its
previous delivery. The input is a file listing with ``folder``, ``file_name`` and ``size_bytes``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    isnull,
    lag,
    left,
    length,
    lit,
    min_by,
    regexp_extract,
    struct,
    substring_index,
    unix_date,
    when,
    xxhash64,
)

from region_risk.functions.values import parse_date
from region_risk.operators.cleaning import clean_incidents, filter_valid_regions
from region_risk.operators.ordering import get_top_n_per_group
from region_risk.schemas import REGION_WEEK_KEY

FILE_KEY = ["folder", "file_name"]
RAW_FOLDER = "raw"
INCOMING_FOLDERS = ("downloads", "staging")

# Components of a snapshot file name.
SNAPSHOT_NAME_MARKER = "_aggregated_data_up_to-"
SNAPSHOT_DATE_PATTERN = r"up_to-(\d{4}-\d{2}-\d{2})"
WORKBOOK_EXTENSION = ".xlsx"


def is_snapshot() -> Column:
    """Return a predicate for file names that follow the snapshot naming convention."""
    return col("file_name").contains(SNAPSHOT_NAME_MARKER) & col("file_name").endswith(
        WORKBOOK_EXTENSION
    )


def filter_raw_folder(files_df: DataFrame) -> DataFrame:
    """Return the files that have landed in the raw folder."""
    return files_df.filter(col("folder") == RAW_FOLDER)


def parse_file_names(files_df: DataFrame) -> DataFrame:
    """Add ``region`` and a nullable ``snapshot_date``, parsed from each workbook's file name."""
    file_name = col("file_name")
    stem = left(file_name, length(file_name) - len(WORKBOOK_EXTENSION))
    return files_df.withColumns(
        {
            "region": substring_index(stem, SNAPSHOT_NAME_MARKER, 1),
            "snapshot_date": parse_date(
                regexp_extract(file_name, SNAPSHOT_DATE_PATTERN, 1)
            ),
        }
    )


def snapshot_sort_key() -> Column:
    """Return an ascending sort key for snapshots: newest first, undated last, then by file name."""
    return struct(
        isnull("snapshot_date").alias("is_undated"),
        (-unix_date("snapshot_date")).alias("age"),
        "file_name",
    )


def build_manifest(files_df: DataFrame) -> DataFrame:
    """List the snapshots in each folder, falling back to its other workbooks if it has none."""
    workbooks_df = files_df.filter(
        col("file_name").endswith(WORKBOOK_EXTENSION)
    ).select(*FILE_KEY, "size_bytes", (~is_snapshot()).alias("by_fallback"))
    snapshots_df = workbooks_df.filter(~col("by_fallback"))
    snapshot_folders_df = snapshots_df.select("folder").distinct()
    fallback_df = workbooks_df.filter("by_fallback").join(
        snapshot_folders_df, "folder", "left_anti"
    )
    return parse_file_names(snapshots_df.unionByName(fallback_df))


def get_latest_snapshots(manifest_df: DataFrame) -> DataFrame:
    """Return each region's latest file in one folder's manifest, and how many it supersedes."""
    latest_file = min_by(
        struct("file_name", "snapshot_date", "size_bytes"), snapshot_sort_key()
    )
    latest_df = manifest_df.groupBy("region").agg(
        latest_file.alias("chosen"), (count("*") - 1).alias("n_superseded")
    )
    return latest_df.select("region", "chosen.*", "n_superseded")


def get_latest_snapshot_pairs(manifest_df: DataFrame) -> DataFrame:
    """Return the two latest files of each region with at least two; ``is_new`` flags the newer."""
    top_two_df = get_top_n_per_group(manifest_df, ["region"], [snapshot_sort_key()], 2)
    return (
        top_two_df.withColumn("n_files", count("*").over(Window.partitionBy("region")))
        .filter(col("n_files") == 2)
        .select("region", "file_name", (col("list_rank") == 1).alias("is_new"))
    )


def plan_sync_actions(
    files_df: DataFrame, incoming_folders: Sequence[str] = INCOMING_FOLDERS
) -> DataFrame:
    """Determine whether each incoming snapshot is 'copied' to the raw folder or 'skipped'.

    Incoming folders are processed in order, and a file is skipped if the raw folder by then has a
    file with the same name and size. In both cases the raw file ends up with the incoming size, so
    each file only needs comparing with the previous file of the same name. ``is_last_copy`` flags
    the copies that are not overwritten later.
    """
    folder_order = array_position(lit([RAW_FOLDER, *incoming_folders]), col("folder"))
    file_name_window = Window.partitionBy("file_name")
    is_copied = ~col("size_bytes").eqNullSafe(
        lag("size_bytes").over(file_name_window.orderBy("turn"))
    )
    last_copy_order = F.max(when(col("action") == "copied", col("turn"))).over(
        file_name_window
    )
    return (
        files_df.select(*FILE_KEY, "size_bytes", folder_order.alias("turn"))
        .filter(is_snapshot() & (col("turn") > 0))
        .withColumn("action", when(is_copied, "copied").otherwise("skipped"))
        .withColumn("is_last_copy", col("turn").eqNullSafe(last_copy_order))
        .filter(col("folder") != RAW_FOLDER)
        .drop("turn")
    )


def exclude_landed_files(files_df: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Exclude files whose name and content hash match a file that has already landed.

    Two incoming files with the same name but different sizes overwrite each other on every sync,
    so the last copy may be identical to the file that landed in the previous sync.
    """
    content_hash = xxhash64("content").alias("digest")
    landed_hashes_df = landed_df.select("file_name", content_hash)
    return (
        files_df.select("*", content_hash)
        .join(landed_hashes_df, landed_hashes_df.columns, "left_anti")
        .drop("digest")
    )


def diff_snapshots(raw_df: DataFrame) -> DataFrame:
    """Return the province-weeks 'added', 'removed' or 'revised' in each region's new snapshot.

    ``raw_df`` holds the raw rows of both snapshots, identified by ``region`` and ``is_new``.
    """
    version_filters = {"old": ~col("is_new"), "new": col("is_new")}
    sum_exprs = {
        f"{version}_{measure}": F.sum(when(condition, col(measure)))
        for version, condition in version_filters.items()
        for measure in ("events", "fatalities")
    }
    has_changed = array("old_events", "old_fatalities") != array(
        "new_events", "new_fatalities"
    )
    change_kind = (
        when(isnull("old_events"), "added")
        .when(isnull("new_events"), "removed")
        .when(has_changed, "revised")
    )
    return (
        filter_valid_regions(clean_incidents(raw_df, keep=["region", "is_new"]))
        .groupBy("region", *REGION_WEEK_KEY)
        .agg(*(expr.alias(name) for name, expr in sum_exprs.items()))
        .select(
            "region", *REGION_WEEK_KEY, change_kind.alias("change_kind"), *sum_exprs
        )
        .dropna(subset="change_kind")
    )
