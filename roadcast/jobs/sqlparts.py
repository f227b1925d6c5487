"""SQL fragments shared by the DuckDB statements that state what the jobs return."""

# Incidents with the parsed time: month/day/year hour:minute, one or two digits for
# month, day, hour and minute, a literal year of any digit count, real dates only.
PARSED_INCIDENTS_CTE = r"""
incident_parts AS (
  SELECT *,
    try_cast(regexp_extract(event_date, '^(\d{1,2})/(\d{1,2})/(\d+) (\d{1,2}):(\d{1,2})$', 1) AS INT) AS p_mo,
    try_cast(regexp_extract(event_date, '^(\d{1,2})/(\d{1,2})/(\d+) (\d{1,2}):(\d{1,2})$', 2) AS INT) AS p_d,
    try_cast(regexp_extract(event_date, '^(\d{1,2})/(\d{1,2})/(\d+) (\d{1,2}):(\d{1,2})$', 3) AS INT) AS p_y,
    try_cast(regexp_extract(event_date, '^(\d{1,2})/(\d{1,2})/(\d+) (\d{1,2}):(\d{1,2})$', 4) AS INT) AS p_h,
    try_cast(regexp_extract(event_date, '^(\d{1,2})/(\d{1,2})/(\d+) (\d{1,2}):(\d{1,2})$', 5) AS INT) AS p_mi
  FROM traffic_incidents
), parsed_incidents AS (
  SELECT * EXCLUDE (p_mo, p_d, p_y, p_h, p_mi),
    CASE WHEN p_mo BETWEEN 1 AND 12 AND p_d BETWEEN 1 AND 31 AND p_h BETWEEN 0 AND 23
              AND p_mi BETWEEN 0 AND 59
         THEN try(make_timestamp(p_y, p_mo, p_d, p_h, p_mi, 0)) END AS event_time
  FROM incident_parts
)"""

# Station key: trimmed, white-space runs made one space, lower case.
STATION_KEY_SQL = r"lower(regexp_replace(regexp_replace({c}, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))"

WEEKDAY_NAME_SQL = ("(['MONDAY','TUESDAY','WEDNESDAY','THURSDAY','FRIDAY','SATURDAY','SUNDAY'])"
                    "[{dow}]")

IN_2017_SQL = ("{c} BETWEEN TIMESTAMP '2017-01-01 00:00:00' AND TIMESTAMP '2017-12-31 23:59:59'")

# Current content of delivered objects: each object's lines from its latest delivery.
CURRENT_LINES_CTE = """
latest_delivery AS (
  SELECT object_name, max(delivered_at) AS delivered_at FROM csv_lines GROUP BY object_name
), current_lines AS (
  SELECT l.* FROM csv_lines l JOIN latest_delivery USING (object_name, delivered_at)
)"""

# Field splitting: a well-formed line, its fields with quotes removed, empty fields null.
_LINE_RE = r'''(?:"[^"]*"|[^",][^,]*|)(?:,(?:"[^"]*"|[^",][^,]*|))*'''
_FIELD_RE = r''',("[^"]*"|[^",][^,]*|)'''
SPLIT_FIELDS_SQL = (
    f"CASE WHEN regexp_full_match({{line}}, '{_LINE_RE}') THEN "
    f"list_transform(regexp_extract_all(',' || {{line}}, '{_FIELD_RE}', 1), "
    "lambda f: CASE WHEN f = '' THEN NULL WHEN f[1] = '\"' THEN nullif(f[2:-2], '') ELSE f END) END"
)
DATETIME_SQL = (r"CASE WHEN regexp_full_match({f}, '\d{{4}}-\d{{2}}-\d{{2}}[ T]\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?') "
                r"THEN try_cast(replace({f}, 'T', ' ') AS TIMESTAMP) END")
INT_SQL = r"CASE WHEN regexp_full_match({f}, '[+-]?\d+') THEN try_cast({f} AS INTEGER) END"
NUMBER_SQL = (r"CASE WHEN regexp_full_match({f}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') "
              r"THEN try_cast({f} AS DOUBLE) END")


def typed_readings_sql(source: str) -> str:
    """SELECT typing readings lines of ``source`` (columns object_name, delivered_at,
    line_no, line) into the six readings columns plus ``reject``."""
    return f"""
SELECT object_name, delivered_at, line_no, line,
  f[1] AS StationName, f[2] AS StationLocation, {DATETIME_SQL.format(f="f[3]")} AS DateTime,
  {INT_SQL.format(f="f[4]")} AS RecordId, {NUMBER_SQL.format(f="f[5]")} AS RoadSurfaceTemperature,
  {NUMBER_SQL.format(f="f[6]")} AS AirTemperature,
  CASE WHEN f IS NULL OR len(f) <> 6 THEN 'field_count'
       WHEN (f[3] IS NOT NULL AND {DATETIME_SQL.format(f="f[3]")} IS NULL)
         OR (f[4] IS NOT NULL AND {INT_SQL.format(f="f[4]")} IS NULL)
         OR (f[5] IS NOT NULL AND {NUMBER_SQL.format(f="f[5]")} IS NULL)
         OR (f[6] IS NOT NULL AND {NUMBER_SQL.format(f="f[6]")} IS NULL) THEN 'bad_value' END AS reject
FROM (SELECT *, {SPLIT_FIELDS_SQL.format(line="line")} AS f FROM {source}
      WHERE object_name LIKE 'conditions/%' AND line_no > 1 AND line <> '')"""


def typed_incidents_sql(source: str) -> str:
    """SELECT typing incident lines of ``source`` into the four incident columns plus ``reject``."""
    return f"""
SELECT object_name, delivered_at, line_no, line,
  f[1] AS EventId, f[2] AS Date, {NUMBER_SQL.format(f="f[3]")} AS Longitude,
  {NUMBER_SQL.format(f="f[4]")} AS Latitude,
  CASE WHEN f IS NULL OR len(f) <> 4 THEN 'field_count'
       WHEN (f[3] IS NOT NULL AND {NUMBER_SQL.format(f="f[3]")} IS NULL)
         OR (f[4] IS NOT NULL AND {NUMBER_SQL.format(f="f[4]")} IS NULL) THEN 'bad_value' END AS reject
FROM (SELECT *, {SPLIT_FIELDS_SQL.format(line="line")} AS f FROM {source}
      WHERE object_name LIKE 'accidents/%' AND line_no > 1 AND line <> '')"""


def parse_time_sql(text: str) -> str:
    """Expression parsing month/day/year hour:minute text in ``text``; null when unreadable."""
    pat = r"^(\d{1,2})/(\d{1,2})/(\d+) (\d{1,2}):(\d{1,2})$"
    g = [f"try_cast(regexp_extract({text}, '{pat}', {i}) AS INT)" for i in range(1, 6)]
    return (f"CASE WHEN {g[0]} BETWEEN 1 AND 12 AND {g[1]} BETWEEN 1 AND 31 AND {g[3]} BETWEEN 0 AND 23 "
            f"AND {g[4]} BETWEEN 0 AND 59 THEN try(make_timestamp({g[2]}, {g[0]}, {g[1]}, {g[3]}, {g[4]}, 0)) END")
