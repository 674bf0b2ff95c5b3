"""Each table-level query restated in plain SQL (DuckDB dialect).

The statements run over views named ``trips``, ``weather_stations`` and
``weather_obs`` and say, independently of the Spark code, what each query
returns; the test suite runs them in DuckDB and compares row multisets. The
distance join is written as brute force on purpose, as a check of the grid
join. Parameters are the study defaults: centre (40.730610, -73.935242),
half-width 3 degrees, years 2013 and 2014, radius 0.2 degrees (squared
0.04), 20 neighbours. Neighbour means sum readings as integers of tenths,
which makes them exact.
"""

# Trip lines with the strictly parsed start and stop times.
_LINES = r"""
lines AS (
  SELECT *,
         CASE WHEN regexp_full_match(starttime, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN try_strptime(starttime, '%Y-%m-%d %H:%M:%S') END AS start_ts,
         CASE WHEN regexp_full_match(stoptime, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN try_strptime(stoptime, '%Y-%m-%d %H:%M:%S') END AS stop_ts
  FROM trips)"""

_ROI = """
roi AS (
  SELECT * FROM weather_stations
  WHERE (latitude - 40.730610e0) * (latitude - 40.730610e0) < 9
    AND (longitude + 73.935242e0) * (longitude + 73.935242e0) < 9)"""

_WX = """
wx AS (
  SELECT station_id, obs_date,
         max(CASE WHEN element = 'PRCP' THEN value / 10e0 END) AS prcp,
         max(CASE WHEN element = 'TMIN' THEN value / 10e0 END) AS tmin,
         max(CASE WHEN element = 'TMAX' THEN value / 10e0 END) AS tmax
  FROM weather_obs
  WHERE qflag IS NULL AND year(obs_date) IN (2013, 2014)
    AND station_id IN (SELECT station_id FROM roi)
  GROUP BY station_id, obs_date)"""

_DOCKS = """
docks AS (
  SELECT s.ride_station_id, p.lat AS start_latitude, p.lon AS start_longitude
  FROM (SELECT DISTINCT start_station_id AS ride_station_id FROM trips WHERE start_station_id IS NOT NULL) s
  LEFT JOIN (
    SELECT start_station_id,
           arg_min(start_station_latitude, (start_ts, start_station_latitude, start_station_longitude)) AS lat,
           arg_min(start_station_longitude, (start_ts, start_station_latitude, start_station_longitude)) AS lon
    FROM lines
    WHERE start_ts IS NOT NULL AND start_station_latitude IS NOT NULL AND start_station_longitude IS NOT NULL
    GROUP BY start_station_id) p ON p.start_station_id = s.ride_station_id)"""

_PAIRS = """
pairs AS (
  SELECT ride_station_id, station_id AS weather_station_id,
         (start_latitude - latitude) * (start_latitude - latitude)
           + (start_longitude - longitude) * (start_longitude - longitude) AS dist2
  FROM docks CROSS JOIN roi
  WHERE start_latitude IS NOT NULL AND start_longitude IS NOT NULL
    AND (start_latitude - latitude) * (start_latitude - latitude)
      + (start_longitude - longitude) * (start_longitude - longitude) <= 0.04e0)"""

_BRIDGE = """
bridge AS (
  SELECT ride_station_id, weather_station_id, CAST(rk AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_station_id ORDER BY dist2, weather_station_id) AS rk
    FROM pairs) p
  WHERE rk <= 20)"""

_DEMAND = """
demand AS (
  SELECT CAST(start_ts AS DATE) AS date, start_station_id AS ride_station_id,
         CAST(count(gender) AS BIGINT) AS n_rides
  FROM lines GROUP BY 1, 2),
lookup AS (
  SELECT d.date, d.ride_station_id,
         sum(CAST(round(w.prcp * 10) AS BIGINT)) / (10e0 * count(w.prcp)) AS prcp,
         sum(CAST(round(w.tmin * 10) AS BIGINT)) / (10e0 * count(w.tmin)) AS tmin,
         sum(CAST(round(w.tmax * 10) AS BIGINT)) / (10e0 * count(w.tmax)) AS tmax
  FROM demand d JOIN bridge b ON d.ride_station_id = b.ride_station_id
  JOIN wx w ON w.station_id = b.weather_station_id AND w.obs_date = d.date
  GROUP BY d.date, d.ride_station_id),
station_day AS (
  SELECT d.date, d.ride_station_id, d.n_rides, l.prcp, l.tmin, l.tmax
  FROM demand d LEFT JOIN lookup l ON d.date = l.date AND d.ride_station_id = l.ride_station_id)"""

_SCAFFOLD = """
dates AS (SELECT DISTINCT CAST(start_ts AS DATE) AS date FROM lines),
scaffold AS (SELECT d.date, b.ride_station_id, b.weather_station_id FROM bridge b CROSS JOIN dates d),
attached AS (
  SELECT s.date, s.ride_station_id, s.weather_station_id, w.prcp, w.tmin, w.tmax
  FROM scaffold s LEFT JOIN wx w ON w.station_id = s.weather_station_id AND w.obs_date = s.date),
averaged AS (
  SELECT date, ride_station_id,
         sum(CAST(round(prcp * 10) AS BIGINT)) / (10e0 * count(prcp)) AS prcp,
         sum(CAST(round(tmin * 10) AS BIGINT)) / (10e0 * count(tmin)) AS tmin,
         sum(CAST(round(tmax * 10) AS BIGINT)) / (10e0 * count(tmax)) AS tmax
  FROM attached GROUP BY date, ride_station_id)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_ALL = (_LINES, _ROI, _WX, _DOCKS, _PAIRS, _BRIDGE, _DEMAND)

SCAN_STATION_CATALOG = "SELECT * FROM weather_stations"

FILTER_REGION = _with(_ROI) + "SELECT * FROM roi"

LOAD_OBSERVATION_YEARS = "SELECT * FROM weather_obs WHERE year(obs_date) IN (2014)"

FILTER_UNFLAGGED_OBS = "SELECT * FROM weather_obs WHERE qflag IS NULL"

SEMI_JOIN_REGION_OBS = _with(_ROI) + "SELECT * FROM weather_obs WHERE station_id IN (SELECT station_id FROM roi)"

DECODE_ELEMENTS = """
SELECT station_id, obs_date, element,
       CASE WHEN element = 'PRCP' THEN value / 10e0 END AS prcp,
       CASE WHEN element = 'TMIN' THEN value / 10e0 END AS tmin,
       CASE WHEN element = 'TMAX' THEN value / 10e0 END AS tmax
FROM weather_obs"""

FLAG_WEATHER_TYPE = """
SELECT station_id, obs_date, element, CASE WHEN starts_with(element, 'WT') THEN 'True' END AS haswx
FROM weather_obs"""

PIVOT_DAILY_WEATHER = """
SELECT station_id, obs_date,
       max(CASE WHEN element = 'PRCP' THEN value / 10e0 END) AS prcp,
       max(CASE WHEN element = 'TMIN' THEN value / 10e0 END) AS tmin,
       max(CASE WHEN element = 'TMAX' THEN value / 10e0 END) AS tmax
FROM weather_obs WHERE qflag IS NULL GROUP BY station_id, obs_date"""

REGIONAL_WEATHER = _with(_ROI, _WX) + "SELECT * FROM wx"

SORT_WEATHER_BY_DATE = REGIONAL_WEATHER + " ORDER BY obs_date, station_id"

WEATHER_QUALITY = _with(_ROI, _WX) + """
SELECT metric, value FROM (
  SELECT
    count(*) FILTER (WHERE station_id IS NULL) / count(*)::DOUBLE AS station_id_missing_values,
    count(*) FILTER (WHERE obs_date IS NULL) / count(*)::DOUBLE AS obs_date_missing_values,
    count(*) FILTER (WHERE prcp IS NULL OR isnan(prcp)) / count(*)::DOUBLE AS prcp_missing_values,
    count(*) FILTER (WHERE tmin IS NULL OR isnan(tmin)) / count(*)::DOUBLE AS tmin_missing_values,
    count(*) FILTER (WHERE tmax IS NULL OR isnan(tmax)) / count(*)::DOUBLE AS tmax_missing_values,
    count(*) FILTER (WHERE prcp < 0) / count(*)::DOUBLE AS neg_prec,
    count(*) FILTER (WHERE tmin > tmax) / count(*)::DOUBLE AS "tmax<tmin",
    count(*) FILTER (WHERE month(obs_date) > 12) / count(*)::DOUBLE AS invalid_month,
    count(*) FILTER (WHERE day(obs_date) > 31) / count(*)::DOUBLE AS invalid_days,
    count(*) FILTER (WHERE obs_date IS NULL) / count(*)::DOUBLE AS unparseable_date
  FROM wx) UNPIVOT (value FOR metric IN (COLUMNS(*)))"""

NEGATIVE_PRCP_RATIO = _with(_ROI, _WX) + """
SELECT count(*) FILTER (WHERE prcp < 0) / count(*)::DOUBLE AS neg_prec FROM wx"""

INVERTED_TEMP_RATIO = _with(_ROI, _WX) + """
SELECT count(*) FILTER (WHERE tmin > tmax) / nullif(count(*), 0)::DOUBLE AS tmax_below_tmin FROM wx"""

HOURLY_DEMAND_PROFILE = _with(_LINES) + """,
started AS (
  SELECT usertype, CAST(start_ts AS DATE) AS date, isodow(start_ts) < 6 AS is_weekday, CAST(hour(start_ts) AS INTEGER) AS start_hour
  FROM lines WHERE start_ts IS NOT NULL),
days AS (SELECT is_weekday, count(DISTINCT date) AS days FROM started GROUP BY ALL)
SELECT usertype, is_weekday, start_hour, count(*) AS n_lines, count(*) / any_value(days)::DOUBLE AS mean_per_day
FROM started JOIN days USING (is_weekday) GROUP BY usertype, is_weekday, start_hour"""

PARSE_RIDE_TIMES = _with(_LINES) + """
SELECT trip_id, CAST(epoch(start_ts) AS BIGINT) AS starttime_ts, CAST(epoch(stop_ts) AS BIGINT) AS stoptime_ts
FROM lines"""

DERIVE_RIDE_DATE = _with(_LINES) + "SELECT trip_id, CAST(start_ts AS DATE) AS date FROM lines"

PROJECT_COLUMNS = """
SELECT trip_id, tripduration, starttime, stoptime, start_station_id AS ride_station_id,
       start_station_latitude AS start_latitude, start_station_longitude AS start_longitude, gender
FROM trips"""

DEDUPE_TRIPS = "SELECT DISTINCT * FROM trips"

DISTINCT_RIDE_STATIONS = _with(_LINES, _DOCKS) + "SELECT * FROM docks"

DISTINCT_RIDE_DATES = _with(_LINES) + "SELECT DISTINCT CAST(start_ts AS DATE) AS date FROM lines"

STATION_DAY_DEMAND = _with(_LINES) + """
SELECT CAST(start_ts AS DATE) AS date, start_station_id AS ride_station_id,
       CAST(count(*) AS BIGINT) AS n_lines, CAST(count(gender) AS BIGINT) AS n_rides
FROM lines GROUP BY 1, 2"""

MISSING_RATIOS = """
SELECT metric || '_missing_values' AS metric, value FROM (
  SELECT
    count(*) FILTER (WHERE trip_id IS NULL) / count(*)::DOUBLE AS trip_id,
    count(*) FILTER (WHERE tripduration IS NULL) / count(*)::DOUBLE AS tripduration,
    count(*) FILTER (WHERE starttime IS NULL) / count(*)::DOUBLE AS starttime,
    count(*) FILTER (WHERE stoptime IS NULL) / count(*)::DOUBLE AS stoptime,
    count(*) FILTER (WHERE start_station_id IS NULL) / count(*)::DOUBLE AS start_station_id,
    count(*) FILTER (WHERE start_station_name IS NULL) / count(*)::DOUBLE AS start_station_name,
    count(*) FILTER (WHERE start_station_latitude IS NULL OR isnan(start_station_latitude)) / count(*)::DOUBLE AS start_station_latitude,
    count(*) FILTER (WHERE start_station_longitude IS NULL OR isnan(start_station_longitude)) / count(*)::DOUBLE AS start_station_longitude,
    count(*) FILTER (WHERE end_station_id IS NULL) / count(*)::DOUBLE AS end_station_id,
    count(*) FILTER (WHERE end_station_name IS NULL) / count(*)::DOUBLE AS end_station_name,
    count(*) FILTER (WHERE end_station_latitude IS NULL OR isnan(end_station_latitude)) / count(*)::DOUBLE AS end_station_latitude,
    count(*) FILTER (WHERE end_station_longitude IS NULL OR isnan(end_station_longitude)) / count(*)::DOUBLE AS end_station_longitude,
    count(*) FILTER (WHERE bikeid IS NULL) / count(*)::DOUBLE AS bikeid,
    count(*) FILTER (WHERE usertype IS NULL) / count(*)::DOUBLE AS usertype,
    count(*) FILTER (WHERE birth_year IS NULL) / count(*)::DOUBLE AS birth_year,
    count(*) FILTER (WHERE gender IS NULL) / count(*)::DOUBLE AS gender,
    count(*) FILTER (WHERE source_file IS NULL) / count(*)::DOUBLE AS source_file,
    count(*) FILTER (WHERE loaded_at IS NULL) / count(*)::DOUBLE AS loaded_at
  FROM trips) UNPIVOT (value FOR metric IN (COLUMNS(*)))"""

_RIDE_RULES = _with(_LINES) + """
SELECT
  count(*) FILTER (WHERE abs(tripduration - (epoch(stop_ts) - epoch(start_ts))) > 0) / count(*)::DOUBLE AS "Inconsistent tripduration",
  count(*) FILTER (WHERE regexp_matches(starttime, '^[0-9]{4}-[0-9]{2}-')
                     AND TRY_CAST(substr(starttime, 6, 2) AS INTEGER) > 12) / count(*)::DOUBLE AS invalid_month,
  count(*) FILTER (WHERE regexp_matches(starttime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND TRY_CAST(substr(starttime, 9, 2) AS INTEGER) > 31) / count(*)::DOUBLE AS invalid_days,
  count(*) FILTER (WHERE starttime IS NOT NULL AND start_ts IS NULL) / count(*)::DOUBLE AS unparseable_date
FROM lines"""

RIDE_QUALITY = "SELECT metric, value FROM (" + _RIDE_RULES + ") UNPIVOT (value FOR metric IN (COLUMNS(*)))"

INVALID_MONTH_RATIO = "SELECT invalid_month FROM (" + _RIDE_RULES + ")"

INVALID_DAY_RATIO = "SELECT invalid_days FROM (" + _RIDE_RULES + ")"

UNPARSEABLE_DATE_RATIO = "SELECT unparseable_date FROM (" + _RIDE_RULES + ")"

DURATION_MISMATCH_RATIO = 'SELECT "Inconsistent tripduration" AS inconsistent_tripduration FROM (' + _RIDE_RULES + ")"

RADIUS_JOIN = _with(_LINES, _ROI, _DOCKS, _PAIRS) + "SELECT * FROM pairs"

CAP_NEIGHBOURS = _with(_LINES, _ROI, _DOCKS, _PAIRS, _BRIDGE) + "SELECT * FROM bridge"

UNMATCHED_RIDE_STATIONS = _with(_LINES, _ROI, _DOCKS, _PAIRS) + """
SELECT d.ride_station_id, d.start_latitude, d.start_longitude,
       CAST((SELECT count(*) FROM trips t WHERE t.start_station_id = d.ride_station_id) AS BIGINT) AS n_lines
FROM docks d WHERE d.ride_station_id NOT IN (SELECT ride_station_id FROM pairs)"""

CROSS_JOIN_DATES = _with(*_ALL, _SCAFFOLD) + "SELECT * FROM scaffold"

ATTACH_DAILY_WEATHER = _with(*_ALL, _SCAFFOLD) + "SELECT * FROM attached"

AVERAGE_NEIGHBOUR_WEATHER = _with(*_ALL, _SCAFFOLD) + "SELECT * FROM averaged"

WEATHER_DEMAND = _with(*_ALL) + "SELECT * FROM station_day"

ENRICH_TRIPS = _with(*_ALL) + """
SELECT t.* EXCLUDE (start_ts, stop_ts), CAST(epoch(t.start_ts) AS BIGINT) AS starttime_ts, CAST(epoch(t.stop_ts) AS BIGINT) AS stoptime_ts,
       CAST(t.start_ts AS DATE) AS date, s.prcp, s.tmin, s.tmax
FROM lines t LEFT JOIN station_day s
  ON s.date = CAST(t.start_ts AS DATE) AND s.ride_station_id = t.start_station_id"""

PREVIEW_ROWS = WEATHER_DEMAND + " ORDER BY date NULLS FIRST, ride_station_id NULLS FIRST LIMIT 10"

TABLE_ROW_COUNTS = _with(_ROI, _WX) + """
SELECT 'trips' AS table_name, CAST(count(*) AS BIGINT) AS n FROM trips
UNION ALL SELECT 'weather_stations', count(*) FROM weather_stations
UNION ALL SELECT 'weather_obs', count(*) FROM weather_obs
UNION ALL SELECT 'regional_stations', count(*) FROM roi
UNION ALL SELECT 'regional_weather', count(*) FROM wx
UNION ALL SELECT 'ride_stations', count(DISTINCT start_station_id) FROM trips"""

QUALITY_REPORT = _with(*_ALL, _SCAFFOLD) + """,
weather_section AS (""" + WEATHER_QUALITY.replace(_with(_ROI, _WX), "") + """),
ride_section AS (
  SELECT metric, value FROM (""" + _RIDE_RULES.replace(_with(_LINES), "") + """) UNPIVOT (value FOR metric IN (COLUMNS(*)))
  UNION ALL
  SELECT 'unmatched_ride_stations', count(*)::DOUBLE FROM docks WHERE ride_station_id NOT IN (SELECT ride_station_id FROM pairs)),
averaged_section AS (
  SELECT metric, value FROM (
    SELECT
      count(*) FILTER (WHERE date IS NULL) / count(*)::DOUBLE AS date_missing_values,
      count(*) FILTER (WHERE ride_station_id IS NULL) / count(*)::DOUBLE AS ride_station_id_missing_values,
      count(*) FILTER (WHERE prcp IS NULL OR isnan(prcp)) / count(*)::DOUBLE AS prcp_missing_values,
      count(*) FILTER (WHERE tmin IS NULL OR isnan(tmin)) / count(*)::DOUBLE AS tmin_missing_values,
      count(*) FILTER (WHERE tmax IS NULL OR isnan(tmax)) / count(*)::DOUBLE AS tmax_missing_values,
      count(*) FILTER (WHERE prcp < 0) / count(*)::DOUBLE AS neg_prec,
      count(*) FILTER (WHERE tmin > tmax) / count(*)::DOUBLE AS "tmax<tmin",
      count(*) FILTER (WHERE month(date) > 12) / count(*)::DOUBLE AS invalid_month,
      count(*) FILTER (WHERE day(date) > 31) / count(*)::DOUBLE AS invalid_days,
      count(*) FILTER (WHERE date IS NULL) / count(*)::DOUBLE AS unparseable_date
    FROM averaged) UNPIVOT (value FOR metric IN (COLUMNS(*))))
SELECT 'weather_data' AS dataset, metric, value FROM weather_section
UNION ALL SELECT 'ride_data', metric, value FROM ride_section
UNION ALL SELECT 'weather_per_station_and_day', metric, value FROM averaged_section"""

DAILY_DEMAND_SERIES = _with(*_ALL) + """
SELECT date, CAST(sum(n_rides) AS BIGINT) AS n_rides, avg(tmax) AS tmax, avg(prcp) AS prcp
FROM station_day WHERE date IS NOT NULL GROUP BY date"""

DAILY_RIDES_VS_TMAX = "SELECT date, n_rides, tmax FROM (" + DAILY_DEMAND_SERIES + ")"

DAILY_RIDES_VS_PRCP = "SELECT date, n_rides, prcp FROM (" + DAILY_DEMAND_SERIES + ")"

FLAG_WEEKDAY = _with(*_ALL) + """
SELECT date, ride_station_id, coalesce(isodow(date) <= 5, false) AS is_weekday FROM station_day"""

FLAG_PRECIPITATION = _with(*_ALL) + """
SELECT date, ride_station_id, CASE WHEN prcp IS NULL THEN true ELSE prcp <> 0 END AS precipitation FROM station_day"""

ONE_HOT_STATIONS = _with(*_ALL) + """
SELECT ride_station_id,
       CAST(row_number() OVER (ORDER BY CAST(ride_station_id AS VARCHAR) NULLS LAST) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT ride_station_id FROM station_day WHERE date IS NOT NULL)"""

ASSEMBLE_FEATURES = _with(*_ALL) + """,
idx AS (
  SELECT ride_station_id,
         CAST(row_number() OVER (ORDER BY CAST(ride_station_id AS VARCHAR) NULLS LAST) - 1 AS INTEGER) AS idx
  FROM (SELECT DISTINCT ride_station_id FROM station_day WHERE date IS NOT NULL)),
rows AS (SELECT s.*, i.idx FROM station_day s JOIN idx i ON s.ride_station_id IS NOT DISTINCT FROM i.ride_station_id
         WHERE s.date IS NOT NULL)
SELECT date, ride_station_id, 0 AS feature_index, 1.0e0 AS value FROM rows WHERE isodow(date) <= 5
UNION ALL SELECT date, ride_station_id, 1, 1.0e0 FROM rows WHERE prcp IS NULL OR prcp <> 0
UNION ALL SELECT date, ride_station_id, 2 + idx, 1.0e0 FROM rows"""

DEMAND_BY_TEMPERATURE_BIN = _with(*_ALL) + """
SELECT 5e0 * floor(tmax / 5e0) AS tmax_bin, CAST(count(*) AS BIGINT) AS n_station_days,
       CAST(sum(n_rides) AS BIGINT) AS n_rides, sum(n_rides) / count(*)::DOUBLE AS mean_rides
FROM station_day GROUP BY 1"""

TRIP_DURATION_VS_WEATHER = "SELECT date, CAST(count(*) AS BIGINT) AS n_lines, avg(tripduration) AS mean_duration, avg(prcp) AS prcp, avg(tmax) AS tmax FROM (" + ENRICH_TRIPS + ") WHERE date IS NOT NULL GROUP BY date"

DEMAND_BY_PRECIPITATION_BAND = _with(*_ALL) + """
SELECT CASE WHEN prcp IS NULL THEN NULL WHEN prcp <= 0 THEN 'none' WHEN prcp < 2.5 THEN 'light'
            WHEN prcp < 10 THEN 'moderate' ELSE 'heavy' END AS prcp_band,
       CAST(count(*) AS BIGINT) AS n_station_days, CAST(sum(n_rides) AS BIGINT) AS n_rides,
       sum(n_rides) / count(*)::DOUBLE AS mean_rides
FROM station_day GROUP BY 1"""

NEIGHBOUR_COVERAGE = _with(*_ALL) + """
SELECT s.ride_station_id, CAST(count(*) AS BIGINT) AS n_days,
       avg(CASE WHEN w.prcp IS NOT NULL THEN 1e0 ELSE 0e0 END) AS nearest_prcp_share,
       avg(CASE WHEN w.tmin IS NOT NULL THEN 1e0 ELSE 0e0 END) AS nearest_tmin_share,
       avg(CASE WHEN w.tmax IS NOT NULL THEN 1e0 ELSE 0e0 END) AS nearest_tmax_share,
       avg(CASE WHEN s.prcp IS NOT NULL THEN 1e0 ELSE 0e0 END) AS average_prcp_share,
       avg(CASE WHEN s.tmin IS NOT NULL THEN 1e0 ELSE 0e0 END) AS average_tmin_share,
       avg(CASE WHEN s.tmax IS NOT NULL THEN 1e0 ELSE 0e0 END) AS average_tmax_share
FROM station_day s JOIN bridge b ON b.ride_station_id = s.ride_station_id AND b.rank = 1
LEFT JOIN wx w ON w.station_id = b.weather_station_id AND w.obs_date = s.date
WHERE s.date IS NOT NULL
GROUP BY s.ride_station_id"""

# Stations keep their stored row position (a scan without ORDER BY returns
# rows in file order when insertion order is preserved, DuckDB's default).
CAP_NEIGHBOURS_CATALOG_ORDER = _with(
    _LINES,
    """
positioned AS (SELECT *, row_number() OVER () - 1 AS pos FROM weather_stations)""",
    _ROI.replace("FROM weather_stations", "FROM positioned"),
    _DOCKS,
) + """,
near AS (
  SELECT ride_station_id, station_id AS weather_station_id, pos FROM docks CROSS JOIN roi
  WHERE start_latitude IS NOT NULL AND start_longitude IS NOT NULL
    AND (start_latitude - latitude) * (start_latitude - latitude)
      + (start_longitude - longitude) * (start_longitude - longitude) <= 0.04e0)
SELECT ride_station_id, weather_station_id, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY ride_station_id ORDER BY pos) AS rk FROM near)
WHERE rk <= 20"""

DOCK_MOVES = _with(_LINES) + """,
per_position AS (
  SELECT start_station_id AS ride_station_id, start_station_latitude AS start_latitude,
         start_station_longitude AS start_longitude,
         min(CAST(start_ts AS DATE)) AS first_date, max(CAST(start_ts AS DATE)) AS last_date,
         CAST(count(*) AS BIGINT) AS n_lines
  FROM lines
  WHERE start_ts IS NOT NULL AND start_station_id IS NOT NULL
    AND start_station_latitude IS NOT NULL AND start_station_longitude IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT * FROM per_position
WHERE ride_station_id IN (SELECT ride_station_id FROM per_position GROUP BY 1 HAVING count(*) > 1)"""
