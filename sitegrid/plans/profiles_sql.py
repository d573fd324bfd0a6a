"""Cross-check SQL (DuckDB dialect) for the profile-store, sync and run-summary queries.

Tables are registered as views under their own names. ``now`` is the fixed merge time
of the jobs (2026-07-01 00:00:00).
"""

NOW = "TIMESTAMP '2026-07-01 00:00:00'"

_UNIQUE_RESULTS = "(SELECT DISTINCT * FROM profile_results)"

UPSERT_PROFILES_SQL = f"""
WITH win AS (
  SELECT billboard_id, profile FROM (
    SELECT *, row_number() OVER (PARTITION BY billboard_id ORDER BY returned_at DESC, run_id DESC, seq DESC) AS rn
    FROM profile_results WHERE status = 'success' AND billboard_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT coalesce(p._id, w.billboard_id) AS _id,
  CASE WHEN w.billboard_id IS NOT NULL THEN w.profile ELSE p.profile END AS profile,
  CASE WHEN w.billboard_id IS NOT NULL THEN {NOW} ELSE p.computed_at END AS computed_at,
  p.market_id, p.organization_id, p.synced_at
FROM profiles p FULL OUTER JOIN win w ON p._id = w.billboard_id
"""

STALE_PROFILES_SQL = """
WITH win AS (
  SELECT billboard_id, returned_at FROM (
    SELECT *, row_number() OVER (PARTITION BY billboard_id ORDER BY returned_at DESC, run_id DESC, seq DESC) AS rn
    FROM profile_results WHERE status = 'success' AND billboard_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT p._id, p.computed_at, w.returned_at AS latest_result_at
FROM profiles p JOIN win w ON p._id = w.billboard_id
WHERE p.computed_at IS NULL OR w.returned_at > p.computed_at
"""

SYNC_LISTINGS_SQL = f"""
WITH keyed AS (SELECT * FROM market_listings WHERE source_iid IS NOT NULL AND source_iid <> ''),
last AS (
  SELECT source_iid, max(id) AS last_id,
    arg_max(organization_id, id) FILTER (WHERE organization_id IS NOT NULL AND organization_id <> '') AS last_org
  FROM keyed GROUP BY source_iid
)
SELECT p._id, p.profile, p.computed_at,
  CASE WHEN l.source_iid IS NOT NULL THEN l.last_id ELSE p.market_id END AS market_id,
  CASE WHEN l.source_iid IS NOT NULL THEN coalesce(l.last_org, p.organization_id) ELSE p.organization_id END AS organization_id,
  CASE WHEN l.source_iid IS NOT NULL THEN {NOW} ELSE p.synced_at END AS synced_at
FROM profiles p LEFT JOIN last l ON p._id = l.source_iid
"""

SYNC_UNMATCHED_SQL = """
SELECT id, source_iid FROM market_listings
WHERE source_iid IS NOT NULL AND source_iid <> '' AND source_iid NOT IN (SELECT _id FROM profiles)
"""

SYNC_SUMMARY_SQL = """
SELECT count(*) AS total,
  count(*) FILTER (WHERE source_iid <> '' AND source_iid IN (SELECT _id FROM profiles)) AS matched,
  count(*) FILTER (WHERE source_iid <> '' AND source_iid IN (SELECT _id FROM profiles)) AS updated,
  count(*) FILTER (WHERE source_iid <> '' AND source_iid NOT IN (SELECT _id FROM profiles)) AS not_found
FROM market_listings
"""

SYNC_STATUS_SQL = """
SELECT _id, profile IS NOT NULL AS has_profile,
  CASE WHEN market_id IS NULL OR market_id = '' THEN 'Not Set' ELSE market_id END AS market_id,
  CASE WHEN organization_id IS NULL OR organization_id = '' THEN 'Not Set' ELSE organization_id END AS organization_id,
  coalesce(market_id <> '' AND organization_id <> '', false) AS synced
FROM profiles
"""

SYNC_TOTALS_SQL = """
SELECT count(*) AS profiles, count(profile) AS with_profile,
  count(*) FILTER (WHERE market_id <> '' AND organization_id <> '') AS synced
FROM profiles
"""

SCAN_KEYED_TABLE_SQL = "SELECT id, source_iid, organization_id FROM market_listings"

LISTING_DUPLICATES_SQL = """
SELECT source_iid, count(*) AS n_listings, list_sort(list(id)) AS listing_ids, max(id) AS last_id
FROM market_listings WHERE source_iid IS NOT NULL AND source_iid <> ''
GROUP BY source_iid HAVING count(*) >= 2
"""

BATCH_SUMMARY_SQL = f"""
SELECT run_id, batch_id,
  count(*) FILTER (WHERE status = 'success') AS successes,
  count(*) FILTER (WHERE status <> 'success') AS errors,
  coalesce(list(coalesce(error, 'Unknown error') ORDER BY seq) FILTER (WHERE status <> 'success'), [])[1:3] AS messages
FROM {_UNIQUE_RESULTS} r WHERE batch_id IS NOT NULL
GROUP BY run_id, batch_id
"""

RUN_SUMMARY_SQL = f"""
SELECT run_id, count(*) AS processed,
  count(*) FILTER (WHERE status = 'success') AS success,
  count(*) FILTER (WHERE status NOT IN ('success', 'skipped')) AS error,
  count(*) FILTER (WHERE status = 'skipped') AS skipped,
  CASE WHEN count(*) = count(*) FILTER (WHERE status = 'skipped') THEN 100.0
    ELSE round(100.0 * count(*) FILTER (WHERE status = 'success')
      / (count(*) - count(*) FILTER (WHERE status = 'skipped')), 2) END AS success_rate
FROM (SELECT DISTINCT run_id, seq, status FROM profile_results) r
GROUP BY run_id
"""

ERROR_MESSAGE_COUNTS_SQL = f"""
SELECT coalesce(error, 'Unknown error') AS message, count(*) AS n_results,
  count(DISTINCT run_id) AS n_runs, count(DISTINCT billboard_id) AS n_ids
FROM {_UNIQUE_RESULTS} r WHERE status NOT IN ('success', 'skipped')
GROUP BY 1
"""

UPSERT_CATEGORIES_SQL = """
SELECT name, cid AS category_id FROM (
  SELECT name, trim(category_id, E' \\t\\n\\r') AS cid,
    row_number() OVER (PARTITION BY name ORDER BY seq DESC) AS rn
  FROM format_categories WHERE trim(category_id, E' \\t\\n\\r') <> ''
) WHERE rn = 1
"""

PROFILE_TITLES_SQL = """
SELECT _id,
  CASE WHEN json_valid(profile) AND json_type(profile) = 'OBJECT' AND json_type(profile, '$.title') = 'VARCHAR'
    THEN json_extract_string(profile, '$.title') END AS title,
  coalesce(market_id <> '', false) AS has_market
FROM profiles
"""

TASK_PROGRESS_SQL = """
SELECT f.run_id, coalesce(t.started, 0) AS started, coalesce(t.completed, 0) AS completed,
  CASE WHEN coalesce(t.started, 0) > 0 THEN CAST(floor(100.0 * t.completed / t.started) AS INTEGER) END AS percent,
  CASE WHEN f.state_name IN ('Running', 'Pending', 'Scheduled') THEN 'running'
    WHEN f.state_name = 'Paused' THEN 'paused'
    WHEN f.state_name = 'Completed' THEN 'completed'
    WHEN f.state_name IN ('Failed', 'Crashed', 'Cancelled') THEN 'failed' ELSE 'other' END AS state_class
FROM flow_runs f LEFT JOIN (
  SELECT run_id, count(*) AS started, count(*) FILTER (WHERE state_name = 'Completed') AS completed
  FROM task_runs WHERE starts_with(name, 'process_batch_task') GROUP BY run_id
) t USING (run_id)
"""

RUN_DURATIONS_SQL = """
SELECT f.run_id, f.flow_name, f.state_name,
  CAST(trunc(epoch(f.end_time) - epoch(f.start_time)) AS BIGINT) AS duration_seconds,
  coalesce(t.n, 0) AS n_tasks, coalesce(t.failed, 0) AS failed_tasks, coalesce(t.open, 0) AS open_tasks
FROM flow_runs f LEFT JOIN (
  SELECT run_id, count(*) AS n, count(*) FILTER (WHERE state_name IN ('Failed', 'Crashed')) AS failed,
    count(*) FILTER (WHERE end_time IS NULL) AS open
  FROM task_runs GROUP BY run_id
) t USING (run_id)
"""

PREVIEW_RECENT_TASKS_SQL = """
SELECT run_id, rank, task_run_id, name, state_name, start_time FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY run_id ORDER BY start_time DESC NULLS LAST, task_run_id) AS INTEGER) AS rank
  FROM task_runs
) WHERE rank <= 10
"""

REUPLOADED_SHEETS_SQL = """
SELECT vendor_name, sheet, count(*) AS n_uploads, list_sort(list(file_id)) AS file_ids,
  arg_max(file_id, (uploaded_at, file_id)) AS latest_file_id
FROM (
  SELECT vendor_name, file_id, uploaded_at,
    trim(regexp_replace(lower(original_filename), '\\s*\\(\\d+\\)(\\.[^.]*)?$', '\\1')) AS sheet
  FROM vendor_files
) GROUP BY vendor_name, sheet HAVING count(*) >= 2
"""
