"""Cross-check SQL (DuckDB dialect) for geocoding, listings, clean-inventory reports and batching.

The clean inventory is restated with the stage A expressions of ``inventory_sql``.
"""

from sitegrid.plans.inventory_sql import STAGE_A_CTES, strip_sql

_REPLY_TYPE = (
    '{"status": "VARCHAR", "results": [{"formatted_address": "VARCHAR", '
    '"address_components": [{"long_name": "VARCHAR", "types": ["VARCHAR"]}]}]}'
)

PARSED_REPLIES = f"""
parsed_replies AS (
  SELECT lat, lon, http_status, response, fetched_at,
    CASE WHEN response IS NOT NULL AND json_valid(response) THEN from_json(response, '{_REPLY_TYPE}') END AS d
  FROM geocode_responses
),
replies AS (
  SELECT lat, lon, http_status, response, fetched_at,
    coalesce(d.status = 'OK' AND len(d.results) > 0, false) AS ok,
    d.results[1] AS r0,
    CASE WHEN response IS NULL THEN 'HTTP_' || CAST(http_status AS VARCHAR) ELSE d.status END AS reply_status
  FROM parsed_replies
),
classified AS (
  SELECT *,
    CASE WHEN ok THEN r0.formatted_address END AS formatted_address,
    CASE WHEN ok THEN list_filter(r0.address_components, lambda c: list_contains(c.types, 'locality'))[-1].long_name END AS city,
    CASE WHEN ok THEN list_filter(r0.address_components, lambda c: NOT coalesce(list_contains(c.types, 'locality'), false)
      AND (list_contains(c.types, 'sublocality') OR list_contains(c.types, 'neighborhood')))[-1].long_name END AS area,
    CASE WHEN ok THEN list_filter(r0.address_components, lambda c: NOT coalesce(list_contains(c.types, 'locality'), false)
      AND NOT coalesce(list_contains(c.types, 'sublocality') OR list_contains(c.types, 'neighborhood'), false)
      AND list_contains(c.types, 'route'))[-1].long_name END AS street
  FROM replies
)"""

PARSE_GEOCODE_RESPONSE_SQL = f"""
WITH {PARSED_REPLIES}
SELECT lat, lon, fetched_at, ok, formatted_address, city, area, street FROM classified
"""

LOOKUP = f"""
{PARSED_REPLIES},
best AS (
  SELECT lat, lon, formatted_address, city, area, street FROM (
    SELECT *, row_number() OVER (PARTITION BY lat, lon ORDER BY fetched_at DESC, response DESC NULLS LAST) AS rn
    FROM classified WHERE ok
  ) WHERE rn = 1
),
latest AS (
  SELECT lat, lon, reply_status, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY lat, lon ORDER BY fetched_at DESC, response DESC NULLS LAST) AS rn
    FROM classified
  ) WHERE rn = 1
),
lookup AS (
  SELECT l.lat, l.lon, b.formatted_address, b.city, b.area, b.street,
    CASE WHEN b.lat IS NOT NULL THEN 'OK' ELSE l.reply_status END AS status
  FROM latest l LEFT JOIN best b ON l.lat = b.lat AND l.lon = b.lon
)"""

GEOCODE_CACHE_REFRESH_SQL = f"WITH {LOOKUP}\nSELECT lat, lon, formatted_address, city, area, street, status FROM lookup"

GEOCODE_RETRY_QUEUE_SQL = f"""
WITH {PARSED_REPLIES}
SELECT c.lat, c.lon, count(*) AS attempts,
  arg_max(reply_status, (fetched_at, coalesce(response, ''))) AS last_status, max(fetched_at) AS last_fetched_at
FROM classified c
GROUP BY c.lat, c.lon HAVING NOT bool_or(ok)
"""

_CLEAN = """,
clean AS (
  SELECT file_id, billboard_id, lat, lon, width AS width_ft, height AS height_ft,
    CAST(freq AS INTEGER) AS frequency_per_minute, CAST(qty AS INTEGER) AS quantity,
    base AS base_rate_per_month, coalesce(card_own, base * 1.10) AS card_rate_per_month,
    base AS base_rate_per_unit, coalesce(card_own, base * 1.10) AS card_rate_per_unit,
    city_t AS city, area_d AS area, coalesce(district, city_t) AS district, location_d AS location,
    fmt AS format_type, light AS lighting_type, image_urls,
    CASE WHEN keeps_locality THEN locality END AS locality, locality AS raw_locality, row_no
  FROM imputed WHERE reject_reason IS NULL
)"""

CLEAN = STAGE_A_CTES + _CLEAN

INVENTORY_STATS_SQL = (
    CLEAN
    + """
SELECT file_id, count(*) AS rows, count(DISTINCT raw_locality) AS localities,
  avg(width_ft) AS mean_width, avg(height_ft) AS mean_height
FROM clean GROUP BY file_id
"""
)

VALUE_DISTRIBUTION_SQL = (
    CLEAN
    + """
SELECT 'format_type' AS "column", format_type AS value, count(*) AS n FROM clean WHERE format_type IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'lighting_type', lighting_type, count(*) FROM clean WHERE lighting_type IS NOT NULL GROUP BY 2
"""
)

CROSS_FILE_DUPLICATES_SQL = (
    CLEAN
    + """
SELECT billboard_id, count(DISTINCT file_id) AS n_files, list_sort(list(DISTINCT file_id)) AS file_ids,
  count(DISTINCT (lat, lon)) AS distinct_points
FROM clean GROUP BY billboard_id HAVING count(DISTINCT file_id) >= 2
"""
)

PRICE_BY_CITY_FORMAT_SQL = (
    CLEAN
    + f"""
SELECT {strip_sql('city')} AS city_key, format_type, count(*) AS n_sites,
  median(base_rate_per_month) AS median_base, avg(card_rate_per_month) AS mean_card
FROM clean WHERE base_rate_per_month IS NOT NULL GROUP BY 1, 2
"""
)

MAP_POINTS_SQL = (
    CLEAN
    + """
SELECT file_id, billboard_id, lat AS latitude, lon AS longitude FROM clean WHERE lat IS NOT NULL AND lon IS NOT NULL
"""
)

SITES_WITHOUT_LISTING_SQL = (
    CLEAN
    + """
SELECT billboard_id, count(DISTINCT file_id) AS n_files FROM clean
WHERE billboard_id NOT IN (SELECT source_iid FROM market_listings WHERE source_iid IS NOT NULL)
GROUP BY billboard_id
"""
)

VENDOR_QUALITY_SCORECARD_SQL = (
    STAGE_A_CTES
    + """
SELECT f.vendor_name, count(*) AS files, sum(r.rows) AS rows, sum(r.null_ids) AS null_ids,
  sum(r.rows) - sum(r.null_ids) - sum(coalesce(k.kept, 0)) AS duplicate_rows,
  sum(coalesce(k.validated, 0)) AS validated, sum(coalesce(k.rejected, 0)) AS rejected,
  CASE WHEN sum(coalesce(k.kept, 0)) > 0 THEN sum(coalesce(k.rejected, 0)) / sum(coalesce(k.kept, 0)) END AS reject_rate
FROM (SELECT file_id, count(*) AS rows, count(*) FILTER (WHERE billboard_id IS NULL) AS null_ids FROM raw GROUP BY file_id) r
JOIN vendor_files f USING (file_id)
LEFT JOIN (
  SELECT file_id, count(*) AS kept, count(*) FILTER (WHERE reject_reason IS NULL) AS validated,
    count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected
  FROM checked GROUP BY file_id
) k USING (file_id)
GROUP BY f.vendor_name
"""
)

_CATALOGUE = f""",
catalogue AS (
  SELECT key, cid FROM (
    SELECT regexp_replace(lower(name), '[\\s_]+', '', 'g') AS key, {strip_sql('category_id')} AS cid,
      row_number() OVER (PARTITION BY regexp_replace(lower(name), '[\\s_]+', '', 'g') ORDER BY seq DESC) AS rn
    FROM format_categories WHERE {strip_sql('category_id')} <> ''
  ) WHERE rn = 1
),
tokens AS (
  SELECT format_type, replace(CASE WHEN t = 'nan' THEN '' ELSE t END, ' ', '_') AS format_token FROM (
    SELECT DISTINCT format_type, regexp_replace({strip_sql('format_type')}, '\\s+', ' ', 'g') AS t
    FROM clean WHERE format_type IS NOT NULL
  )
)"""

LISTING_CATEGORIES_SQL = (
    CLEAN
    + _CATALOGUE
    + """
SELECT t.format_type, t.format_token, c.cid AS category_id
FROM tokens t LEFT JOIN catalogue c ON regexp_replace(lower(t.format_token), '[\\s_]+', '', 'g') = c.key
"""
)

MISSING_CATEGORIES_SQL = (
    CLEAN
    + _CATALOGUE
    + """
SELECT t.format_type, (SELECT count(*) FROM clean c2 WHERE c2.format_type = t.format_type) AS n_sites
FROM tokens t LEFT JOIN catalogue c ON regexp_replace(lower(t.format_token), '[\\s_]+', '', 'g') = c.key
WHERE c.cid IS NULL AND t.format_type <> ''
"""
)

CLEAN_INVENTORY_GEOCODED_SQL = (
    CLEAN
    + ",\n"
    + LOOKUP.lstrip()
    + f"""
SELECT c.file_id, c.billboard_id, c.lat, c.lon,
  CASE WHEN (c.location IS NULL OR {strip_sql('c.location')} = '') AND c.lat IS NOT NULL AND c.lon IS NOT NULL
    THEN g.formatted_address ELSE c.location END AS location
FROM clean c LEFT JOIN lookup g ON c.lat = g.lat AND c.lon = g.lon
"""
)

SKIP_EXISTING_SQL = (
    CLEAN
    + """
SELECT file_id, billboard_id, billboard_id IN (SELECT _id FROM profiles) AS skipped FROM clean
"""
)

ASSIGN_BATCHES_SQL = (
    CLEAN
    + """
SELECT file_id, billboard_id, CAST((rn - 1) // 10 + 1 AS INTEGER) AS batch_id, CAST((rn - 1) % 10 + 1 AS INTEGER) AS position
FROM (
  SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY row_no) AS rn
  FROM clean WHERE billboard_id NOT IN (SELECT _id FROM profiles)
)
"""
)
