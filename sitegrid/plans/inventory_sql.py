"""Cross-check SQL (DuckDB dialect) for the stage A queries, over tables registered as views.

Each constant is a complete query that states the same result as its Spark job in
``sitegrid.plans.inventory``; the tests compare the two. They are written independently
of the Spark code, with window functions where the Spark jobs use aggregations.
"""

from __future__ import annotations

from sitegrid.functions.text import NA_TOKENS

# Unicode White_Space characters, as a regular-expression class.
WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def num_sql(x: str) -> str:
    s = strip_sql(x)
    return f"(CASE WHEN regexp_matches({s}, '^[+-]?[0-9]+([.][0-9]+)?$') THEN TRY_CAST({s} AS DOUBLE) END)"


def int_sql(x: str) -> str:
    d = num_sql(x)
    return f"(CASE WHEN {d} = floor({d}) AND abs({d}) <= 2147483647 THEN CAST({d} AS INTEGER) END)"


def title_sql(x: str) -> str:
    ch = "substr({x}, i, 1)".format(x=x)
    prev = "substr({x}, i - 1, 1)".format(x=x)
    return (
        f"array_to_string(list_transform(range(1, length({x}) + 1), lambda i: "
        f"CASE WHEN regexp_matches({ch}, '^\\pL$') AND (i = 1 OR NOT regexp_matches({prev}, '^\\pL$')) "
        f"THEN upper({ch}) ELSE lower({ch}) END), '')"
    )


def price_sql(x: str) -> str:
    m = f"regexp_extract(replace({x}, ',', ''), '([0-9]+([.][0-9]+)?)', 1)"
    return f"(CASE WHEN {m} <> '' THEN TRY_CAST({m} AS DOUBLE) END)"


def marked_sql(x: str, axis: str) -> str:
    m = f"regexp_extract({x}, '(?i)([0-9]+([.][0-9]+)?)\\s*{axis}', 1)"
    return f"(CASE WHEN {m} <> '' THEN TRY_CAST({m} AS DOUBLE) END)"


_NA = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)

_FIELDS = [
    "billboard_id", "latitude", "longitude", "coordinates", "width_ft", "height_ft", "dimensions",
    "quantity", "lighting_type", "format_type", "location", "address", "image_urls", "minimal_price",
    "locality", "frequency_per_minute", "city", "area", "district", "base_rate_per_month",
    "card_rate_per_month",
]

_FLAGS = ["billboard_id", "format_type", "area", "location", "minimal_price", "image_urls"]


def _nulled() -> str:
    return ",\n  ".join(f"CASE WHEN {f} IN ({_NA}) THEN NULL ELSE {f} END AS {f}" for f in _FIELDS)


def _flags() -> str:
    targets = "list_transform(rename_mapping, lambda m: m.target_field)"
    cols = [f"coalesce(list_contains({targets}, '{f}'), false) AS maps_{f}" for f in _FLAGS]
    cols.append("coalesce(list_contains(keep_columns, 'locality'), false) AS keeps_locality")
    return ",\n  ".join(cols)


_PARTS = "string_split(coordinates, ',')"
_COORD_OK = (
    f"(coordinates IS NOT NULL AND {strip_sql('coordinates')} NOT IN ('', '0', '0,0', 'nan') "
    f"AND len({_PARTS}) >= 2 AND {num_sql(_PARTS + '[1]')} IS NOT NULL AND {num_sql(_PARTS + '[2]')} IS NOT NULL)"
)
_REPLACE = "(latitude IS NULL OR longitude IS NULL)"

# Common table expressions of stage A: raw -> kept -> parsed -> stats -> imputed.
STAGE_A_CTES = f"""
WITH raw AS (
  SELECT file_id, row_no,
  {_nulled()}
  FROM vendor_rows
),
flags AS (
  SELECT file_id,
  {_flags()}
  FROM vendor_files
),
keyed AS (
  SELECT * REPLACE ({strip_sql('billboard_id')} AS billboard_id) FROM raw WHERE billboard_id IS NOT NULL
),
kept AS (
  SELECT k.*, f.* EXCLUDE (file_id) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id, billboard_id ORDER BY row_no) AS rn FROM keyed
  ) k JOIN flags f USING (file_id) WHERE rn = 1
),
std AS (
  SELECT *,
    replace(CASE format_type WHEN 'Bus Shelter' THEN 'Bus_Shelter' WHEN 'Skywalk' THEN 'Gantry'
      WHEN 'Digital OOH' THEN 'Digital_OOH' WHEN 'Road Median' THEN 'Road_Median'
      WHEN 'Pole Kiosk' THEN 'Pole_Kiosk' WHEN 'Hoarding' THEN 'Hoarding' ELSE format_type END, ' ', '_') AS fmt,
    {strip_sql('upper(lighting_type)')} AS light_up
  FROM kept
),
parsed AS (
  SELECT *,
    CASE light_up WHEN 'NON LIT' THEN 'Unlit' WHEN 'UNLIT' THEN 'Unlit' WHEN 'BACK LIT' THEN 'Backlit'
      WHEN 'FRONT LIT' THEN 'Frontlit' WHEN 'LED' THEN 'Digital' WHEN 'DIGITAL' THEN 'Digital'
      WHEN 'AMBIENT LIT' THEN 'Ambilit' WHEN 'AMBIENT' THEN 'Ambilit' WHEN 'AMBILIT' THEN 'Ambilit'
      ELSE {title_sql('light_up')} END AS light,
    CASE WHEN {_REPLACE} THEN (CASE WHEN {_COORD_OK} THEN {num_sql(_PARTS + '[2]')} END)
      ELSE {num_sql('latitude')} END AS lat,
    CASE WHEN {_REPLACE} THEN (CASE WHEN {_COORD_OK} THEN {num_sql(_PARTS + '[1]')} END)
      ELSE {num_sql('longitude')} END AS lon,
    {title_sql('city')} AS city_t,
    CASE WHEN maps_area THEN area
      WHEN contains(locality, ',') THEN {strip_sql("split_part(locality, ',', 1)")}
      ELSE locality END AS area_d,
    CASE WHEN maps_location THEN location ELSE address END AS location_d,
    coalesce({num_sql('width_ft')}, {marked_sql('dimensions', 'W')}) AS w_own,
    coalesce({num_sql('height_ft')}, {marked_sql('dimensions', 'H')}) AS h_own,
    {int_sql('frequency_per_minute')} AS freq_own,
    {int_sql('quantity')} AS qty_own,
    {price_sql('minimal_price')} AS min_p,
    {price_sql('base_rate_per_month')} AS base_own,
    {price_sql('card_rate_per_month')} AS card_own
  FROM std
),
checked AS (
  SELECT *,
    CASE WHEN image_urls IS NULL OR lower({strip_sql('image_urls')}) IN ('', 'nan', 'null', 'none', '[]') THEN 'image'
      WHEN lat IS NULL OR lon IS NULL OR (lat = 0 AND lon = 0) THEN 'coordinates' END AS reject_reason
  FROM parsed
),
imputed AS (
  SELECT *,
    CASE WHEN maps_format_type THEN coalesce(w_own, CASE WHEN fmt = 'Bus_Shelter' THEN 25.0 END,
      avg(w_own) OVER (PARTITION BY file_id, fmt), 20.0) ELSE w_own END AS width,
    CASE WHEN maps_format_type THEN coalesce(h_own, CASE WHEN fmt = 'Bus_Shelter' THEN 5.0 END,
      avg(h_own) OVER (PARTITION BY file_id, fmt), 10.0) ELSE h_own END AS height,
    coalesce(freq_own, CASE WHEN fmt = 'Digital_OOH' OR light = 'Digital' THEN 10 ELSE 0 END) AS freq,
    CASE WHEN qty_own IS NULL OR qty_own = 0 THEN 1 ELSE qty_own END AS qty,
    coalesce(base_own, min_p, CASE WHEN maps_minimal_price THEN
      coalesce(nullif(median(min_p) OVER (PARTITION BY file_id), 0), 15000.0) END) AS base
  FROM checked
)
"""

CLEAN_INVENTORY_SQL = (
    STAGE_A_CTES
    + """
SELECT file_id, billboard_id, lat, lon, width AS width_ft, height AS height_ft,
  CAST(freq AS INTEGER) AS frequency_per_minute, CAST(qty AS INTEGER) AS quantity,
  base AS base_rate_per_month, coalesce(card_own, base * 1.10) AS card_rate_per_month,
  base AS base_rate_per_unit, coalesce(card_own, base * 1.10) AS card_rate_per_unit,
  city_t AS city, area_d AS area, coalesce(district, city_t) AS district, location_d AS location,
  fmt AS format_type, light AS lighting_type, image_urls,
  CASE WHEN keeps_locality THEN locality END AS locality
FROM imputed WHERE reject_reason IS NULL
"""
)

INVENTORY_IDS_DEDUP_SQL = STAGE_A_CTES + "SELECT file_id, row_no, billboard_id FROM kept"

STANDARDIZE_VALUES_SQL = STAGE_A_CTES + "SELECT file_id, billboard_id, fmt AS format_type, light AS lighting_type FROM parsed"

FILL_GEOGRAPHY_SQL = (
    STAGE_A_CTES
    + """SELECT file_id, billboard_id, lat, lon, city_t AS city, coalesce(district, city_t) AS district,
  area_d AS area, location_d AS location FROM parsed"""
)

IMPUTE_DIMENSIONS_SQL = (
    STAGE_A_CTES
    + """SELECT file_id, billboard_id, width AS width_ft, height AS height_ft,
  CAST(freq AS INTEGER) AS frequency_per_minute, CAST(qty AS INTEGER) AS quantity FROM imputed"""
)

IMPUTE_PRICES_SQL = (
    STAGE_A_CTES
    + """SELECT file_id, billboard_id, base AS base_rate_per_month, coalesce(card_own, base * 1.10) AS card_rate_per_month,
  base AS base_rate_per_unit, coalesce(card_own, base * 1.10) AS card_rate_per_unit FROM imputed"""
)

VALIDATE_ROWS_SQL = STAGE_A_CTES + "SELECT file_id, billboard_id, reject_reason FROM checked"

_FILE_COUNTS = """,
counts AS (
  SELECT i.file_id, i.input_rows,
    coalesce(k.kept_rows, 0) AS kept_rows, coalesce(k.eligible, 0) AS eligible,
    coalesce(k.validated_rows, 0) AS validated_rows, coalesce(k.dropped_images, 0) AS dropped_images,
    coalesce(k.dropped_coords, 0) AS dropped_coords
  FROM (SELECT file_id, count(*) AS input_rows FROM vendor_rows GROUP BY file_id) i
  LEFT JOIN (
    SELECT file_id, count(*) AS kept_rows,
      count(*) FILTER (WHERE (location_d IS NULL OR %s = '') AND lat IS NOT NULL AND lon IS NOT NULL) AS eligible,
      count(*) FILTER (WHERE reject_reason IS NULL) AS validated_rows,
      count(*) FILTER (WHERE reject_reason = 'image') AS dropped_images,
      count(*) FILTER (WHERE reject_reason = 'coordinates') AS dropped_coords
    FROM checked GROUP BY file_id
  ) k USING (file_id)
)
""" % strip_sql("location_d")

VALIDATION_REPORT_SQL = (
    STAGE_A_CTES
    + _FILE_COUNTS
    + """SELECT file_id, validated_rows, dropped_images, dropped_coords,
  CASE WHEN dropped_images + dropped_coords > 0 THEN 'SUCCESS_WITH_DROPS' ELSE 'SUCCESS' END AS status
FROM counts"""
)

STAGE_METRICS_SQL = (
    STAGE_A_CTES
    + _FILE_COUNTS
    + """SELECT file_id, step, metric, value FROM (
  SELECT file_id, 1 AS step, 'input_rows' AS metric, input_rows AS value FROM counts
  UNION ALL SELECT file_id, 1, 'output_rows', kept_rows FROM counts
  UNION ALL SELECT file_id, 2, 'total_rows', kept_rows FROM counts
  UNION ALL SELECT file_id, 2, 'eligible', eligible FROM counts
  UNION ALL SELECT file_id, 3, 'input_rows', kept_rows FROM counts
  UNION ALL SELECT file_id, 3, 'output_rows', kept_rows FROM counts
  UNION ALL SELECT file_id, 4, 'input_rows', kept_rows FROM counts
  UNION ALL SELECT file_id, 4, 'output_rows', kept_rows FROM counts
  UNION ALL SELECT file_id, 5, 'validated_rows', validated_rows FROM counts
  UNION ALL SELECT file_id, 5, 'dropped_images', dropped_images FROM counts
  UNION ALL SELECT file_id, 5, 'dropped_coords', dropped_coords FROM counts
)"""
)
