"""Cross-check SQL (DuckDB dialect) for the inventory and the rates of sites over all files."""

from sitegrid.plans.inventory_sql import CLEAN_INVENTORY_SQL

CURRENT_INVENTORY_SQL = f"""
WITH clean AS ({CLEAN_INVENTORY_SQL}),
standing AS (
  SELECT file_id, uploaded_at FROM vendor_files WHERE file_id IN (SELECT file_id FROM clean)
  QUALIFY row_number() OVER (
    PARTITION BY regexp_replace(original_filename, '\\.[^.]*$', '') ORDER BY uploaded_at DESC, file_id DESC) = 1
)
SELECT billboard_id, file_id, clean.* EXCLUDE (billboard_id, file_id)
FROM clean JOIN standing USING (file_id)
QUALIFY row_number() OVER (PARTITION BY billboard_id ORDER BY uploaded_at DESC, file_id DESC) = 1
"""

SITE_RATE_HISTORY_SQL = f"""
WITH rated AS (
  SELECT billboard_id, file_id, uploaded_at, base_rate_per_month AS base, card_rate_per_month AS card,
    row_number() OVER w AS place, lag(base_rate_per_month) OVER w AS old_base, lag(card_rate_per_month) OVER w AS old_card
  FROM ({CLEAN_INVENTORY_SQL}) JOIN vendor_files USING (file_id)
  WINDOW w AS (PARTITION BY billboard_id ORDER BY uploaded_at, file_id)
),
opened AS (
  SELECT *, row_number() OVER w AS version, lead(place) OVER w AS next_place, lead(uploaded_at) OVER w AS valid_to
  FROM rated WHERE place = 1 OR base IS DISTINCT FROM old_base OR card IS DISTINCT FROM old_card
  WINDOW w AS (PARTITION BY billboard_id ORDER BY place)
)
SELECT billboard_id, version, uploaded_at, valid_to, base, card, file_id,
  coalesce(next_place, (SELECT max(place) + 1 FROM rated r WHERE r.billboard_id = opened.billboard_id)) - place AS uploads
FROM opened
"""
