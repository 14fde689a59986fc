"""DuckDB reference SQL for the workbook queries that need only file metadata."""

_IS_SNAPSHOT = "file_name GLOB '*_aggregated_data_up_to-*.xlsx'"

WORKBOOK_MANIFEST_SQL = rf"""
SELECT folder, file_name, size_bytes, NOT {_IS_SNAPSHOT} AS by_fallback,
       CASE WHEN by_fallback THEN regexp_replace(file_name, '\.xlsx$', '')
            ELSE split_part(file_name, '_aggregated_data_up_to-', 1) END AS region,
       try_cast(regexp_extract(file_name, 'up_to-(\d{{4}}-\d\d-\d\d)', 1) AS DATE) AS snapshot_date
FROM workbooks
WHERE {_IS_SNAPSHOT}
   OR (file_name GLOB '*.xlsx'
       AND folder NOT IN (SELECT folder FROM workbooks WHERE {_IS_SNAPSHOT}))
"""

LATEST_SNAPSHOTS_SQL = f"""
SELECT region, file_name, snapshot_date, size_bytes,
       count(*) OVER (PARTITION BY region) - 1 AS n_superseded
FROM ({WORKBOOK_MANIFEST_SQL})
WHERE folder = 'raw'
QUALIFY row_number() OVER (
    PARTITION BY region ORDER BY snapshot_date DESC NULLS LAST, file_name
) = 1
"""

SYNC_WORKBOOKS_SQL = f"""
WITH snapshots AS (SELECT * FROM workbooks WHERE {_IS_SNAPSHOT})
SELECT f.folder, f.file_name, f.size_bytes,
       CASE WHEN f.size_bytes = coalesce(download.size_bytes, landed.size_bytes)
            THEN 'skipped' ELSE 'copied' END AS action
FROM snapshots f
LEFT JOIN snapshots landed ON landed.file_name = f.file_name AND landed.folder = 'raw'
LEFT JOIN snapshots download
       ON download.file_name = f.file_name
      AND download.folder = 'downloads' AND f.folder = 'staging'
WHERE f.folder IN ('downloads', 'staging')
"""
