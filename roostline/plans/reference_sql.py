"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant is one complete query over views named like the tables. They
state the same rules as the Spark jobs in plain SQL, as an independent check:
copies removed, unregistered coops and out-of-range values rejected, values
rounded to the store's decimals, means as an exact sum over a count. Buckets
are computed from the UTC epoch so no session time zone is involved. A
stream's final result is checked against the SQL of the batch job it equals.
The spectral jobs have no entry: SQL has no Fourier transform.
"""

from __future__ import annotations

_REG = "reg AS (SELECT DISTINCT id FROM coops WHERE id IS NOT NULL)"

_VALID_TELEMETRY = f"""{_REG},
t_rows AS (SELECT DISTINCT seq, time, coop_id, temperature, humidity, nh3_level FROM telemetry),
valid_telemetry AS (
  SELECT seq, time, coop_id,
         TRY_CAST(round(temperature, 2) AS DECIMAL(4,2)) AS temperature,
         TRY_CAST(round(humidity, 2) AS DECIMAL(5,2)) AS humidity,
         TRY_CAST(round(nh3_level, 2) AS DECIMAL(5,2)) AS nh3_level
  FROM t_rows
  WHERE coop_id IN (SELECT id FROM reg)
    AND (temperature IS NULL OR (NOT isnan(temperature) AND abs(round(temperature, 2)) < 100))
    AND (humidity IS NULL OR (NOT isnan(humidity) AND abs(round(humidity, 2)) < 1000))
    AND (nh3_level IS NULL OR (NOT isnan(nh3_level) AND abs(round(nh3_level, 2)) < 1000)))"""

_VALID_ACOUSTIC = f"""{_REG},
a_rows AS (SELECT DISTINCT seq, time, coop_id, stress_level, peak_frequency, vocalization_count FROM acoustic_stress),
valid_acoustic AS (
  SELECT seq, time, coop_id,
         TRY_CAST(round(stress_level, 2) AS DECIMAL(3,2)) AS stress_level,
         TRY_CAST(round(peak_frequency, 2) AS DECIMAL(6,2)) AS peak_frequency,
         vocalization_count
  FROM a_rows
  WHERE coop_id IN (SELECT id FROM reg)
    AND stress_level IS NOT NULL AND NOT isnan(stress_level)
    AND round(stress_level, 2) BETWEEN 0 AND 1
    AND (peak_frequency IS NULL OR (NOT isnan(peak_frequency) AND abs(round(peak_frequency, 2)) < 10000))
    AND (vocalization_count IS NULL OR vocalization_count >= 0))"""

_VALID_VISION = f"""{_REG},
v_rows AS (SELECT DISTINCT seq, time, coop_id, huddling_index, bird_count, active_birds FROM vision_inference),
valid_vision AS (
  SELECT seq, time, coop_id, TRY_CAST(round(huddling_index, 2) AS DECIMAL(3,2)) AS huddling_index,
         bird_count, active_birds
  FROM v_rows
  WHERE coop_id IN (SELECT id FROM reg)
    AND huddling_index IS NOT NULL AND NOT isnan(huddling_index)
    AND round(huddling_index, 2) BETWEEN 0 AND 1
    AND (bird_count IS NULL OR bird_count >= 0)
    AND (active_birds IS NULL OR active_birds >= 0))"""

_VALID_YIELD = f"""{_REG},
valid_yield AS (
  SELECT DISTINCT time, coop_id, quantity, coalesce(cracked, 0) AS cracked, coalesce(dirty, 0) AS dirty,
         cracked AS raw_cracked, dirty AS raw_dirty
  FROM egg_yield
  WHERE coop_id IN (SELECT id FROM reg) AND quantity >= 0
    AND (cracked IS NULL OR cracked >= 0) AND (dirty IS NULL OR dirty >= 0))"""


def _bucket(seconds: int, col: str = "time") -> str:
    return f"to_timestamp(floor(epoch_us({col}) / {seconds * 1_000_000}) * {seconds})"


def _mean(col: str) -> str:
    return f"CAST(sum({col}) AS DOUBLE) / nullif(count({col}), 0)"


AS_OF = "TIMESTAMPTZ '2026-12-31 00:00:00+00'"

TELEMETRY_HOURLY = f"""WITH {_VALID_TELEMETRY}
SELECT {_bucket(3600)} AS bucket, coop_id, {_mean('temperature')} AS avg_temp,
       {_mean('humidity')} AS avg_humidity, {_mean('nh3_level')} AS avg_nh3
FROM valid_telemetry GROUP BY 1, 2"""

TELEMETRY_DAILY = TELEMETRY_HOURLY.replace(_bucket(3600), _bucket(86400))

ACOUSTIC_HOURLY = f"""WITH {_VALID_ACOUSTIC}
SELECT {_bucket(3600)} AS bucket, coop_id, {_mean('stress_level')} AS avg_stress,
       {_mean('peak_frequency')} AS avg_peak_freq, CAST(sum(vocalization_count) AS BIGINT) AS total_vocalizations
FROM valid_acoustic GROUP BY 1, 2"""

ACOUSTIC_DAILY = ACOUSTIC_HOURLY.replace(_bucket(3600), _bucket(86400))

VISION_HOURLY = f"""WITH {_VALID_VISION}
SELECT {_bucket(3600)} AS bucket, coop_id, {_mean('huddling_index')} AS avg_huddling,
       {_mean('bird_count')} AS avg_bird_count, {_mean('active_birds')} AS avg_active_birds
FROM valid_vision GROUP BY 1, 2"""

VISION_DAILY = VISION_HOURLY.replace(_bucket(3600), _bucket(86400))

TELEMETRY_HISTORY = f"""WITH {_VALID_TELEMETRY}
SELECT {_bucket(3600)} AS time, coop_id, {_mean('temperature')} AS avg_temp,
       {_mean('humidity')} AS avg_humidity, {_mean('nh3_level')} AS avg_nh3
FROM valid_telemetry WHERE time <= {AS_OF}
GROUP BY 1, 2 HAVING {_bucket(3600)} >= {AS_OF} - INTERVAL 7 DAY"""

TELEMETRY_EXTREMES_HOURLY = f"""WITH {_VALID_TELEMETRY}
SELECT {_bucket(3600)} AS bucket, coop_id, {_mean('temperature')} AS avg_temp,
       {_mean('humidity')} AS avg_humidity, {_mean('nh3_level')} AS avg_nh3,
       max(temperature) AS max_temp, min(temperature) AS min_temp
FROM valid_telemetry WHERE coop_id IN (SELECT id FROM coops WHERE type = 'deep_litter')
GROUP BY 1, 2"""

VISION_SUMMARY_DAILY = f"""WITH {_VALID_VISION}
SELECT {_bucket(86400)} AS bucket, coop_id, {_mean('huddling_index')} AS avg_huddling,
       max(huddling_index) AS peak_huddling,
       CAST(round({_mean('bird_count')}) AS INTEGER) AS avg_birds,
       CAST(round({_mean('active_birds')}) AS INTEGER) AS avg_active
FROM valid_vision GROUP BY 1, 2"""

STRESS_HISTORY = f"""WITH {_VALID_ACOUSTIC}, v_rows AS (SELECT DISTINCT seq, time, coop_id, huddling_index, bird_count,
  active_birds FROM vision_inference),
valid_vision AS (
  SELECT seq, time, coop_id, CAST(round(huddling_index, 2) AS DECIMAL(3,2)) AS huddling_index
  FROM v_rows WHERE coop_id IN (SELECT id FROM reg) AND huddling_index IS NOT NULL AND NOT isnan(huddling_index)
    AND round(huddling_index, 2) BETWEEN 0 AND 1 AND (bird_count IS NULL OR bird_count >= 0)
    AND (active_birds IS NULL OR active_birds >= 0)),
a AS (SELECT {_bucket(3600)} AS bucket, coop_id, {_mean('stress_level')} AS s,
             CAST(sum(vocalization_count) AS BIGINT) AS tv
      FROM valid_acoustic WHERE time <= {AS_OF} GROUP BY 1, 2),
v AS (SELECT {_bucket(3600)} AS bucket, coop_id, {_mean('huddling_index')} AS h
      FROM valid_vision WHERE time <= {AS_OF} GROUP BY 1, 2)
SELECT a.bucket AS time, a.coop_id, a.s AS acoustic_stress, a.tv AS total_vocalizations, v.h AS huddling_index
FROM a LEFT JOIN v ON a.bucket = v.bucket AND a.coop_id = v.coop_id
WHERE a.bucket >= {AS_OF} - INTERVAL 7 DAY"""

TELEMETRY_LATEST = f"""WITH {_VALID_TELEMETRY}
SELECT time, coop_id, seq, temperature, humidity, nh3_level FROM (
  SELECT *, row_number() OVER (PARTITION BY coop_id ORDER BY time DESC, seq DESC) AS rn
  FROM valid_telemetry WHERE time <= {AS_OF}) WHERE rn = 1"""

SILENT_COOPS = f"""WITH {_VALID_TELEMETRY},
last AS (SELECT coop_id, max(time) AS last_seen FROM valid_telemetry WHERE time <= {AS_OF} GROUP BY 1)
SELECT c.id AS coop_id, c.name, l.last_seen FROM coops c LEFT JOIN last l ON l.coop_id = c.id
WHERE l.last_seen IS NULL OR l.last_seen <= {AS_OF} - INTERVAL 1 HOUR"""

INCIDENT_COUNT = f"""WITH {_VALID_TELEMETRY}
SELECT CAST(count(*) FILTER (WHERE temperature > 32 OR nh3_level > 20) AS BIGINT) AS incidents
FROM valid_telemetry WHERE time BETWEEN {AS_OF} - INTERVAL 30 DAY AND {AS_OF}"""

YIELD_TOTALS = f"""WITH {_VALID_YIELD}
SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_eggs, CAST(coalesce(sum(cracked), 0) AS BIGINT) AS total_cracked,
       CAST(coalesce(sum(dirty), 0) AS BIGINT) AS total_dirty
FROM valid_yield WHERE time BETWEEN {AS_OF} - INTERVAL 30 DAY AND {AS_OF}"""

YIELD_HISTORY = f"""WITH {_VALID_YIELD}
SELECT time, coop_id, quantity, cracked, dirty FROM valid_yield
WHERE time BETWEEN {AS_OF} - INTERVAL 30 DAY AND {AS_OF}"""

YIELD_FORECAST = f"""WITH {_VALID_YIELD},
ranked AS (SELECT coop_id, quantity, row_number() OVER (PARTITION BY coop_id ORDER BY time DESC, quantity DESC) AS rn
           FROM valid_yield WHERE time <= {AS_OF})
SELECT coop_id, CAST(round(avg(quantity)) AS BIGINT) AS forecasted_yield FROM ranked WHERE rn <= 3 GROUP BY 1"""

EGG_QUALITY_RATES = f"""WITH {_VALID_YIELD},
tot AS (SELECT sum(quantity) AS e, sum(cracked) AS c, sum(dirty) AS d FROM valid_yield
        WHERE time BETWEEN {AS_OF} - INTERVAL 30 DAY AND {AS_OF})
SELECT round(CAST(c AS DOUBLE) / nullif(e, 0) * 100, 2) AS cracked_pct,
       round(CAST(d AS DOUBLE) / nullif(e, 0) * 100, 2) AS dirty_pct FROM tot"""

LAY_RATE = f"""WITH {_VALID_YIELD},
cap AS (SELECT id, min(capacity) AS capacity FROM coops GROUP BY id),
daily AS (SELECT CAST(to_timestamp(floor(epoch_us(time) / 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS date,
                 coop_id, CAST(sum(quantity) AS BIGINT) AS eggs
          FROM valid_yield GROUP BY 1, 2)
SELECT d.date, d.coop_id, d.eggs, c.capacity,
       CASE WHEN c.capacity > 0 THEN CAST(d.eggs AS DOUBLE) / c.capacity END AS lay_rate,
       CASE WHEN c.capacity > 0 THEN CAST(d.eggs AS DOUBLE) / c.capacity < 0.87 END AS below_target,
       CAST(d.eggs // 30 AS BIGINT) AS trays, CAST(d.eggs % 30 AS BIGINT) AS loose_eggs
FROM daily d LEFT JOIN cap c ON c.id = d.coop_id"""

ACTIVITY_RATIO = f"""WITH {_VALID_VISION}
SELECT seq, time, coop_id,
       CAST(round(100.0 * active_birds / nullif(bird_count, 0)) AS BIGINT) AS activity_pct FROM valid_vision"""

STRESS_CLASS = f"""WITH {_VALID_ACOUSTIC}
SELECT seq, time, coop_id, stress_level,
       CASE WHEN stress_level >= 0.75 THEN 'HIGH' WHEN stress_level >= 0.50 THEN 'MODERATE'
            WHEN stress_level >= 0.25 THEN 'LOW' ELSE 'CALM' END AS stress_class FROM valid_acoustic"""

HUDDLE_CLASS = f"""WITH {_VALID_VISION}
SELECT seq, time, coop_id, huddling_index,
       CASE WHEN huddling_index >= 0.60 THEN 'CLUSTERED' WHEN huddling_index >= 0.35 THEN 'PARTIAL'
            ELSE 'DISPERSED' END AS huddle_class FROM valid_vision"""

COOP_REGISTRY = "SELECT id, name, type, capacity FROM coops"

ORPHAN_CHECK = """SELECT table_name, coop_id, CAST(count(*) AS BIGINT) AS orphan_rows, min(time) AS first_time,
       max(time) AS last_time FROM (
  SELECT 'telemetry' AS table_name, coop_id, time FROM telemetry
  UNION ALL SELECT 'acoustic_stress', coop_id, time FROM acoustic_stress
  UNION ALL SELECT 'vision_inference', coop_id, time FROM vision_inference
  UNION ALL SELECT 'egg_yield', coop_id, time FROM egg_yield) f
WHERE coop_id NOT IN (SELECT id FROM coops WHERE id IS NOT NULL) GROUP BY 1, 2"""

INGEST_FRESHNESS = """SELECT table_name, coop_id, CAST(count(*) AS BIGINT) AS rows, max(time) AS newest FROM (
  SELECT 'telemetry' AS table_name, coop_id, time FROM telemetry
  UNION ALL SELECT 'acoustic_stress', coop_id, time FROM acoustic_stress
  UNION ALL SELECT 'vision_inference', coop_id, time FROM vision_inference
  UNION ALL SELECT 'egg_yield', coop_id, time FROM egg_yield) f GROUP BY 1, 2"""

KEY_CHECK = """SELECT 'coops.id' AS key_name, CAST(id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS rows
FROM coops GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'coops.name', name, CAST(count(*) AS BIGINT) FROM coops GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'egg_yield.coop_day',
       CAST(coop_id AS VARCHAR) || ' ' || strftime(to_timestamp(floor(epoch_us(time) / 86400000000) * 86400) AT TIME ZONE 'UTC', '%Y-%m-%d'),
       CAST(count(*) AS BIGINT) FROM egg_yield GROUP BY 2 HAVING count(*) > 1"""

CASCADE_PURGE = """SELECT seq, time, coop_id, temperature, humidity, nh3_level FROM telemetry
WHERE coop_id IN (SELECT id FROM coops WHERE id IS NOT NULL)"""

OPEN_ALERTS = """SELECT * FROM alerts WHERE resolved = false ORDER BY timestamp DESC, id DESC LIMIT 10"""

FRAME_SAMPLE = """WITH d AS (SELECT DISTINCT frame_id, time, coop_id, det_id, x, y FROM detections)
SELECT frame_id, time, coop_id, det_id, x, y FROM (
  SELECT *, row_number() OVER (PARTITION BY frame_id
      ORDER BY ((det_id % 2147483648) * 2654435761) % 4294967296, det_id) AS rn FROM d) WHERE rn <= 200"""

READING_GAPS = f"""WITH {_VALID_TELEMETRY},
times AS (SELECT DISTINCT coop_id, time FROM valid_telemetry),
pairs AS (SELECT coop_id, lag(time) OVER (PARTITION BY coop_id ORDER BY time) AS gap_start, time AS gap_end FROM times)
SELECT coop_id, gap_start, gap_end, CAST((epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS BIGINT) AS gap_seconds
FROM pairs WHERE gap_start IS NOT NULL AND gap_end - gap_start > INTERVAL 6 HOUR"""

REGISTER_DECODE = """WITH r AS (SELECT DISTINCT time, slave_addr, function_code, register, raw FROM register_log),
s AS (SELECT slave_addr, min(coop_id) AS coop_id FROM sensor_map GROUP BY 1)
SELECT r.time, r.slave_addr, s.coop_id,
       CASE WHEN function_code = 4 AND register = 1 THEN 'temperature'
            WHEN function_code = 4 AND register = 2 THEN 'humidity' ELSE 'nh3_level' END AS metric,
       CASE WHEN function_code = 4 AND register = 1 THEN (CASE WHEN raw >= 32768 THEN raw - 65536 ELSE raw END) / 10.0
            WHEN function_code = 4 AND register = 2 THEN raw / 10.0 ELSE CAST(raw AS DOUBLE) END AS value
FROM r LEFT JOIN s ON s.slave_addr = r.slave_addr
WHERE (function_code = 4 AND register IN (1, 2)) OR (function_code = 3 AND register = 0)"""

MEDIA_TRIAGE = f"""WITH {_VALID_ACOUSTIC}, {_VALID_VISION.replace(_REG + ',', '')},
events AS (SELECT coop_id, time FROM valid_acoustic WHERE stress_level >= 0.75
           UNION SELECT coop_id, time FROM valid_vision WHERE huddling_index >= 0.60),
chunks AS (SELECT DISTINCT id, coop_id, timestamp FROM media_catalog)
SELECT c.id, c.coop_id, c.timestamp,
       EXISTS (SELECT 1 FROM events e WHERE e.coop_id = c.coop_id AND e.time >= c.timestamp
               AND e.time < c.timestamp + INTERVAL 5 MINUTE) AS keep
FROM chunks c"""

HEAT_EPISODES = f"""WITH {_VALID_TELEMETRY},
r AS (SELECT coop_id, time, seq, temperature, nh3_level,
             coalesce(temperature > 32, false) OR coalesce(nh3_level > 20, false) AS hot
      FROM valid_telemetry WHERE temperature IS NOT NULL OR nh3_level IS NOT NULL),
p AS (SELECT *, lag(time) OVER w AS prev_time, lag(hot) OVER w AS prev_hot FROM r
      WINDOW w AS (PARTITION BY coop_id ORDER BY time, seq)),
s AS (SELECT *, CASE WHEN hot AND (prev_time IS NULL OR NOT prev_hot OR time - prev_time > INTERVAL 30 MINUTE)
                     THEN 1 ELSE 0 END AS is_start FROM p),
g AS (SELECT *, sum(is_start) OVER (PARTITION BY coop_id ORDER BY time, seq ROWS UNBOUNDED PRECEDING) AS episode FROM s)
SELECT coop_id, min(time) AS start_time, max(time) AS end_time, count(*) AS readings,
       max(temperature) AS max_temp, max(nh3_level) AS max_nh3
FROM g WHERE hot GROUP BY coop_id, episode"""

STRESS_EPISODES = f"""WITH {_VALID_ACOUSTIC},
r AS (SELECT coop_id, time, seq, stress_level, vocalization_count, stress_level >= 0.75 AS high FROM valid_acoustic),
p AS (SELECT *, lag(time) OVER w AS prev_time, lag(high) OVER w AS prev_high FROM r
      WINDOW w AS (PARTITION BY coop_id ORDER BY time, seq)),
s AS (SELECT *, CASE WHEN high AND (prev_time IS NULL OR NOT prev_high OR time - prev_time > INTERVAL 10 MINUTE)
                     THEN 1 ELSE 0 END AS is_start FROM p),
g AS (SELECT *, sum(is_start) OVER (PARTITION BY coop_id ORDER BY time, seq ROWS UNBOUNDED PRECEDING) AS episode FROM s)
SELECT coop_id, min(time) AS start_time, max(time) AS end_time, count(*) AS scores,
       max(stress_level) AS peak_stress, sum(CAST(stress_level AS DOUBLE)) / count(stress_level) AS mean_stress,
       CAST(sum(vocalization_count) AS BIGINT) AS total_vocalizations
FROM g WHERE high GROUP BY coop_id, episode"""


def _newest(table: str) -> str:
    return (f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY coop_id ORDER BY time DESC, seq DESC) AS rn "
            f"FROM {table} WHERE time <= {AS_OF}) WHERE rn = 1")


_NEWEST_ROWS = f"""{_VALID_TELEMETRY}, {_VALID_ACOUSTIC.replace(_REG + ',', '')}, {_VALID_VISION.replace(_REG + ',', '')},
latest AS ({_newest('valid_telemetry')}),
na AS ({_newest('valid_acoustic')}),
nv AS ({_newest('valid_vision')})"""

STRESS_LIVE = f"""WITH {_NEWEST_ROWS}
SELECT c.id AS coop_id, c.name AS coop_name, c.type AS coop_type,
       coalesce(na.stress_level, CAST(0 AS DECIMAL(3,2))) AS acoustic_stress,
       coalesce(na.peak_frequency, CAST(0 AS DECIMAL(6,2))) AS peak_frequency,
       coalesce(nv.huddling_index, CAST(0 AS DECIMAL(3,2))) AS huddling_index,
       coalesce(nv.bird_count, 0) AS bird_count, coalesce(nv.active_birds, 0) AS active_birds
FROM coops c LEFT JOIN na ON na.coop_id = c.id LEFT JOIN nv ON nv.coop_id = c.id"""

COOP_STATUS = f"""WITH {_NEWEST_ROWS}
SELECT c.id AS coop_id, c.name, c.type, l.time, l.temperature, l.humidity, l.nh3_level,
       coalesce(na.stress_level, CAST(0 AS DECIMAL(3,2))) AS acoustic_stress,
       coalesce(nv.huddling_index, CAST(0 AS DECIMAL(3,2))) AS huddling_index
FROM latest l JOIN coops c ON c.id = l.coop_id LEFT JOIN na ON na.coop_id = c.id LEFT JOIN nv ON nv.coop_id = c.id"""

COOP_MATRIX = f"""WITH {_NEWEST_ROWS},
m AS (
  SELECT c.id AS coop_id, c.name, c.type, c.capacity, l.coop_id IS NOT NULL AS has_telemetry,
         CASE WHEN l.coop_id IS NULL THEN CAST(24 AS DECIMAL(4,2)) ELSE l.temperature END AS temperature,
         CASE WHEN l.coop_id IS NULL THEN CAST(55 AS DECIMAL(5,2)) ELSE l.humidity END AS humidity,
         CASE WHEN l.coop_id IS NULL THEN CAST(0 AS DECIMAL(5,2)) ELSE l.nh3_level END AS nh3_level,
         CASE WHEN na.coop_id IS NULL THEN CAST(0.10 AS DECIMAL(3,2)) ELSE na.stress_level END AS acoustic_stress,
         CASE WHEN nv.coop_id IS NULL THEN CAST(0.10 AS DECIMAL(3,2)) ELSE nv.huddling_index END AS huddling_index
  FROM coops c LEFT JOIN latest l ON l.coop_id = c.id LEFT JOIN na ON na.coop_id = c.id
       LEFT JOIN nv ON nv.coop_id = c.id)
SELECT *, coalesce(temperature > 32, false) AS heat_warning, coalesce(nh3_level > 20, false) AS ammonia_warning,
       coalesce(temperature > 32, false) OR coalesce(nh3_level > 20, false) AS any_warning
FROM m"""

THRESHOLD_ALERTS = f"""WITH {_VALID_TELEMETRY},
latest AS ({_newest('valid_telemetry')}),
names AS (SELECT id AS coop_id, min(name) AS coop_name FROM coops WHERE id IS NOT NULL GROUP BY 1),
hits AS (
  SELECT coop_id, time, 'heat_stress' AS type, 'critical' AS severity, CAST(temperature AS DECIMAL(5,2)) AS value
  FROM latest WHERE temperature > 32
  UNION ALL
  SELECT coop_id, time, 'ammonia', 'warning', nh3_level FROM latest WHERE nh3_level > 20)
SELECT concat_ws('-', h.type, CAST(h.coop_id AS VARCHAR), CAST(epoch_us(h.time) AS VARCHAR)) AS id,
       h.time AS timestamp, h.coop_id, n.coop_name, h.type, h.severity, h.value, true AS mitigated, false AS resolved
FROM hits h LEFT JOIN names n ON n.coop_id = h.coop_id"""

def _over(col: str, limit: int) -> str:
    return f"({col} IS NOT NULL AND (isnan({col}) OR abs(round({col}, 2)) >= {limit}))"


def _rounded(col: str, dtype: str, limit: int) -> str:
    return f"CASE WHEN {col} IS NULL OR {_over(col, limit)} THEN NULL ELSE TRY_CAST(round({col}, 2) AS {dtype}) END"


def _validate(table: str, columns: list[str], outputs: list[str], checks: list[tuple[str, str]]) -> str:
    """Every row of ``table`` with its sorted reasons; all copies of a row but one are 'repeat'."""
    tags = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in checks + [("repeat", "copy > 1")])
    return f"""WITH {_REG},
r AS (SELECT *, row_number() OVER (PARTITION BY {', '.join(columns)}) AS copy FROM {table})
SELECT {', '.join(outputs)}, list_sort(list_filter([{tags}], lambda x: x IS NOT NULL)) AS reasons FROM r"""


_UNKNOWN = ("unknown_coop", "NOT coalesce(coop_id IN (SELECT id FROM reg), false)")

TELEMETRY_VALIDATE = _validate(
    "telemetry",
    ["seq", "time", "coop_id", "temperature", "humidity", "nh3_level"],
    ["seq", "time", "coop_id", f"{_rounded('temperature', 'DECIMAL(4,2)', 100)} AS temperature",
     f"{_rounded('humidity', 'DECIMAL(5,2)', 1000)} AS humidity",
     f"{_rounded('nh3_level', 'DECIMAL(5,2)', 1000)} AS nh3_level"],
    [_UNKNOWN, ("temperature_overflow", _over("temperature", 100)), ("humidity_overflow", _over("humidity", 1000)),
     ("nh3_overflow", _over("nh3_level", 1000))],
)

_STRESS_MISSING = "(stress_level IS NULL OR isnan(stress_level))"

ACOUSTIC_VALIDATE = _validate(
    "acoustic_stress",
    ["seq", "time", "coop_id", "stress_level", "peak_frequency", "vocalization_count"],
    ["seq", "time", "coop_id", f"{_rounded('stress_level', 'DECIMAL(3,2)', 10)} AS stress_level",
     f"{_rounded('peak_frequency', 'DECIMAL(6,2)', 10000)} AS peak_frequency", "vocalization_count"],
    [_UNKNOWN, ("stress_null", _STRESS_MISSING),
     ("stress_range", f"NOT {_STRESS_MISSING} AND (round(stress_level, 2) < 0 OR round(stress_level, 2) > 1)"),
     ("peak_overflow", _over("peak_frequency", 10000)),
     ("vocalization_range", "coalesce(vocalization_count < 0, false)")],
)

_HUDDLE_MISSING = "(huddling_index IS NULL OR isnan(huddling_index))"

VISION_VALIDATE = _validate(
    "vision_inference",
    ["seq", "time", "coop_id", "huddling_index", "bird_count", "active_birds"],
    ["seq", "time", "coop_id", f"{_rounded('huddling_index', 'DECIMAL(3,2)', 10)} AS huddling_index",
     "bird_count", "active_birds"],
    [_UNKNOWN, ("huddling_null", _HUDDLE_MISSING),
     ("huddling_range", f"NOT {_HUDDLE_MISSING} AND (round(huddling_index, 2) < 0 OR round(huddling_index, 2) > 1)"),
     ("bird_count_range", "coalesce(bird_count < 0, false)"),
     ("active_birds_range", "coalesce(active_birds < 0, false)")],
)

EGG_YIELD_VALIDATE = f"""WITH {_REG},
d AS (SELECT DISTINCT time, coop_id, quantity, cracked, dirty FROM egg_yield)
SELECT time, coop_id, quantity, coalesce(cracked, 0) AS cracked, coalesce(dirty, 0) AS dirty,
       list_sort(list_filter([
         CASE WHEN NOT coalesce(coop_id IN (SELECT id FROM reg), false) THEN 'unknown_coop' END,
         CASE WHEN quantity IS NULL OR quantity < 0 THEN 'quantity_range' END,
         CASE WHEN cracked < 0 THEN 'cracked_range' END,
         CASE WHEN dirty < 0 THEN 'dirty_range' END], lambda x: x IS NOT NULL)) AS reasons
FROM d"""

COOPS_VALIDATE = """WITH n AS (SELECT name, count(*) AS k FROM coops GROUP BY name)
SELECT c.id, c.name, c.type, c.capacity, c.created_at,
       list_sort(list_filter([
         CASE WHEN length(c.name) > 50 THEN 'name_length' END,
         CASE WHEN c.name IS NOT NULL AND n.k > 1 THEN 'name_duplicate' END,
         CASE WHEN c.type IS NULL OR c.type NOT IN ('cage', 'deep_litter') THEN 'type_enum' END,
         CASE WHEN c.capacity IS NULL OR c.capacity <= 0 THEN 'capacity_range' END], lambda x: x IS NOT NULL)) AS reasons
FROM coops c LEFT JOIN n ON n.name = c.name"""

STATUS_BANDS = f"""WITH s AS ({COOP_STATUS})
SELECT coop_id,
       CASE WHEN temperature > 32 THEN 'critical' WHEN temperature > 28 THEN 'warning' ELSE 'normal' END AS temp_band,
       CASE WHEN acoustic_stress > 0.6 THEN 'high' WHEN acoustic_stress > 0.35 THEN 'elevated' ELSE 'normal' END
         AS stress_band,
       CASE WHEN acoustic_stress > 0.6 THEN 'HIGH STRESS' ELSE 'STABLE' END AS stress_label,
       CASE WHEN huddling_index > 0.6 THEN 'HUDDLING' ELSE 'DISPERSED' END AS huddle_label
FROM s"""


def _utc_date(col: str) -> str:
    return f"CAST(to_timestamp(floor(epoch_us({col}) / 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE)"


YIELD_CORRELATION = f"""WITH {_VALID_TELEMETRY}, {_VALID_ACOUSTIC.replace(_REG + ',', '')},
{_VALID_VISION.replace(_REG + ',', '')}, {_VALID_YIELD.replace(_REG + ',', '')},
daily AS (SELECT {_utc_date('time')} AS date, coop_id, CAST(sum(quantity) AS BIGINT) AS eggs FROM valid_yield GROUP BY 1, 2),
td AS (SELECT {_utc_date('time')} AS date, coop_id, {_mean('temperature')} AS avg_temp,
              {_mean('humidity')} AS avg_humidity, {_mean('nh3_level')} AS avg_nh3 FROM valid_telemetry GROUP BY 1, 2),
ad AS (SELECT {_utc_date('time')} AS date, coop_id, {_mean('stress_level')} AS avg_stress FROM valid_acoustic GROUP BY 1, 2),
vd AS (SELECT {_utc_date('time')} AS date, coop_id, {_mean('huddling_index')} AS avg_huddling
       FROM valid_vision GROUP BY 1, 2),
f AS (SELECT date, coop_id, 'avg_temp' AS factor, avg_temp AS value FROM td
      UNION ALL SELECT date, coop_id, 'avg_humidity', avg_humidity FROM td
      UNION ALL SELECT date, coop_id, 'avg_nh3', avg_nh3 FROM td
      UNION ALL SELECT date, coop_id, 'avg_stress', avg_stress FROM ad
      UNION ALL SELECT date, coop_id, 'avg_huddling', avg_huddling FROM vd),
p AS (SELECT f.coop_id, f.factor, f.value AS x, CAST(d.eggs AS DOUBLE) AS y
      FROM f JOIN daily d ON d.date = f.date AND d.coop_id = f.coop_id
      WHERE f.value IS NOT NULL AND d.eggs IS NOT NULL),
a AS (SELECT coop_id, factor, count(*) AS n_days, covar_samp(x, y) AS cov, var_samp(x) AS vx, var_samp(y) AS vy
      FROM p GROUP BY 1, 2)
SELECT coop_id, factor, n_days,
       CASE WHEN n_days >= 2 AND vx > 0 AND vy > 0 THEN cov / sqrt(vx * vy) END AS correlation,
       CASE WHEN n_days >= 2 AND vx > 0 THEN cov / vx END AS slope
FROM a"""

NEAREST_NEIGHBOUR = f"""WITH s AS ({FRAME_SAMPLE})
SELECT a.frame_id, a.det_id, min(sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))) AS nn_distance
FROM s a LEFT JOIN s b ON b.frame_id = a.frame_id AND b.det_id <> a.det_id
GROUP BY a.frame_id, a.det_id"""

HUDDLING_INDEX = f"""WITH nn AS ({NEAREST_NEIGHBOUR}),
per AS (SELECT frame_id, count(*) AS m, sum(nn_distance) AS total FROM nn GROUP BY frame_id)
SELECT frame_id,
       CASE WHEN m < 2 THEN 0.0
            ELSE round_even(greatest(0.0, least(1.0, 1 - (total / m) / (0.5 * sqrt(640.0 * 480.0 / m)))), 2)
       END AS huddling_index
FROM per"""

ACTIVE_BIRDS = """WITH d AS (SELECT DISTINCT frame_id, time, coop_id, det_id, x, y FROM detections),
c AS (SELECT frame_id, avg(x) AS cx, avg(y) AS cy, count(*) AS n FROM d GROUP BY frame_id),
r AS (SELECT d.frame_id, c.n, sqrt((d.x - c.cx) * (d.x - c.cx) + (d.y - c.cy) * (d.y - c.cy)) AS dist
      FROM d JOIN c ON c.frame_id = d.frame_id),
m AS (SELECT frame_id, quantile_cont(dist, 0.5) AS median FROM r GROUP BY frame_id)
SELECT r.frame_id, CAST(any_value(r.n) AS INTEGER) AS bird_count,
       CAST(CASE WHEN any_value(r.n) < 2 THEN any_value(r.n)
                 ELSE count(*) FILTER (WHERE r.dist > 0.6 * m.median) END AS INTEGER) AS active_birds
FROM r JOIN m ON m.frame_id = r.frame_id GROUP BY r.frame_id"""

FACT_TABLE_APPEND = f"""WITH {_VALID_TELEMETRY}
SELECT seq, time, coop_id, temperature, humidity, nh3_level, {_utc_date('time')} AS date FROM valid_telemetry"""

FINANCIAL_SUMMARY = f"""WITH t AS ({YIELD_TOTALS}), i AS ({INCIDENT_COUNT}),
m AS (SELECT t.*, i.incidents, CAST(t.total_eggs * 1.83 AS DECIMAL(18,2)) AS revenue FROM t, i)
SELECT total_eggs AS eggs_produced, total_cracked AS cracked, total_dirty AS dirty, revenue,
       incidents AS mitigation_events, CAST(incidents * 162 * 1.83 AS DECIMAL(18,2)) AS revenue_protected,
       CAST(revenue AS DOUBLE) / 59400.0 * 100.0 AS percent_of_target,
       CAST(revenue AS DOUBLE) / 44300.0 * 100.0 AS capital_progress_percent,
       CAST(7.4 AS DOUBLE) AS standard_months, CAST(22 AS INTEGER) AS heat_stress_days
FROM m"""

READING_ASSEMBLE = f"""WITH dec AS ({REGISTER_DECODE}),
k AS (SELECT slave_addr, lower(trim(min({{'c': coop_id, 'k': kind}}).k)) AS kind
      FROM sensor_map WHERE slave_addr IS NOT NULL GROUP BY 1),
g AS (SELECT d.time, d.coop_id,
             max(CASE WHEN k.kind = 'climate' AND d.metric = 'temperature' THEN d.value END) AS t,
             max(CASE WHEN k.kind = 'climate' AND d.metric = 'humidity' THEN d.value END) AS h,
             max(CASE WHEN k.kind IN ('ammonia', 'nh3') AND d.metric = 'nh3_level' THEN d.value END) AS n
      FROM dec d JOIN k ON k.slave_addr = d.slave_addr WHERE d.coop_id IS NOT NULL GROUP BY 1, 2),
a AS (SELECT time, coop_id, CASE WHEN t IS NOT NULL AND h IS NOT NULL THEN t END AS temperature,
             CASE WHEN t IS NOT NULL AND h IS NOT NULL THEN h END AS humidity, n AS nh3_level FROM g)
SELECT * FROM a WHERE temperature IS NOT NULL OR humidity IS NOT NULL OR nh3_level IS NOT NULL"""

TELEMETRY_INGEST = f"""WITH {_REG}, a AS ({READING_ASSEMBLE})
SELECT time, coop_id, {_rounded('temperature', 'DECIMAL(4,2)', 100)} AS temperature,
       {_rounded('humidity', 'DECIMAL(5,2)', 1000)} AS humidity, {_rounded('nh3_level', 'DECIMAL(5,2)', 1000)} AS nh3_level
FROM a
WHERE coalesce(coop_id IN (SELECT id FROM reg), false) AND NOT {_over('temperature', 100)}
  AND NOT {_over('humidity', 1000)} AND NOT {_over('nh3_level', 1000)}"""

YIELD_INGEST = f"""WITH v AS ({EGG_YIELD_VALIDATE})
SELECT time, coop_id, quantity, cracked, dirty, {_utc_date('time')} AS date FROM v WHERE len(reasons) = 0"""

VISION_SCORING = f"""WITH keys AS (SELECT frame_id, min(time) AS time, min(coop_id) AS coop_id FROM detections GROUP BY 1),
h AS ({HUDDLING_INDEX}), a AS ({ACTIVE_BIRDS})
SELECT k.frame_id, k.time, k.coop_id, h.huddling_index, a.bird_count, a.active_birds,
       CASE WHEN h.huddling_index >= 0.60 THEN 'CLUSTERED' WHEN h.huddling_index >= 0.35 THEN 'PARTIAL'
            ELSE 'DISPERSED' END AS huddle_class
FROM keys k JOIN h ON h.frame_id = k.frame_id JOIN a ON a.frame_id = k.frame_id"""

COLD_COMPACT = f"""SELECT seq, time, coop_id, temperature, humidity, nh3_level, {_utc_date('time')} AS date
FROM telemetry WHERE time < TIMESTAMPTZ '2026-12-24 00:00:00+00'"""

STREAM_LATEST = f"""WITH {_VALID_TELEMETRY}
SELECT time, coop_id, seq, temperature, humidity, nh3_level FROM (
  SELECT *, row_number() OVER (PARTITION BY coop_id ORDER BY time DESC, seq DESC) AS rn FROM valid_telemetry)
WHERE rn = 1"""

STREAM_ALERTS = f"""WITH {_VALID_TELEMETRY},
names AS (SELECT id AS coop_id, min(name) AS coop_name FROM coops WHERE id IS NOT NULL GROUP BY 1),
hits AS (
  SELECT coop_id, time, 'heat_stress' AS type, 'critical' AS severity, CAST(temperature AS DECIMAL(5,2)) AS value
  FROM valid_telemetry WHERE temperature > 32
  UNION ALL
  SELECT coop_id, time, 'ammonia', 'warning', nh3_level FROM valid_telemetry WHERE nh3_level > 20),
k AS (SELECT coop_id, time, type, any_value(severity) AS severity, max(value) AS value FROM hits GROUP BY 1, 2, 3)
SELECT concat_ws('-', k.type, CAST(k.coop_id AS VARCHAR), CAST(epoch_us(k.time) AS VARCHAR)) AS id,
       k.time AS timestamp, k.coop_id, n.coop_name, k.type, k.severity, k.value, true AS mitigated, false AS resolved
FROM k LEFT JOIN names n ON n.coop_id = k.coop_id"""

# White space trimmed from chat terms: Java's \s and the Unicode space separators.
_SPACE = r"[\t\n\x0B\f\r \x{00a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]"

COOP_LOOKUP = f"""WITH r AS (
  SELECT request_id, term, lower(regexp_replace(term, '^{_SPACE}+|{_SPACE}+$', '', 'g')) AS key FROM chat_requests),
m AS (SELECT r.request_id, min(c.id) AS coop_id
      FROM r JOIN coops c ON length(r.key) > 0 AND c.id IS NOT NULL
           AND (contains(lower(c.name), r.key) OR CAST(c.id AS VARCHAR) = r.key)
      GROUP BY 1)
SELECT r.request_id, r.term, m.coop_id FROM r LEFT JOIN m ON m.request_id = r.request_id"""

COOP_DETAIL = f"""WITH {_NEWEST_ROWS},
lk AS ({COOP_LOOKUP}),
registry AS (SELECT id AS coop_id, min({{'n': name, 't': type, 'c': capacity}}) AS s FROM coops WHERE id IS NOT NULL GROUP BY 1),
oa AS ({OPEN_ALERTS}),
na2 AS (SELECT coop_id, arg_max({{'i': id, 'm': message}}, {{'t': timestamp, 'i': id}}) AS s FROM oa GROUP BY 1)
SELECT lk.request_id, lk.coop_id, rg.s.n AS name, rg.s.t AS type, rg.s.c AS capacity,
       l.temperature, l.humidity, l.nh3_level,
       coalesce(na.stress_level, CAST(0 AS DECIMAL(3,2))) AS acoustic_stress,
       coalesce(nv.huddling_index, CAST(0 AS DECIMAL(3,2))) AS huddling_index,
       coalesce(nv.bird_count, 0) AS bird_count, coalesce(nv.active_birds, 0) AS active_birds,
       na2.s.i AS alert_id, na2.s.m AS alert_message
FROM lk LEFT JOIN registry rg ON rg.coop_id = lk.coop_id LEFT JOIN latest l ON l.coop_id = lk.coop_id
     LEFT JOIN na ON na.coop_id = lk.coop_id LEFT JOIN nv ON nv.coop_id = lk.coop_id
     LEFT JOIN na2 ON na2.coop_id = lk.coop_id
WHERE lk.coop_id IS NOT NULL"""

STRESS_CLIMATE_OVERLAP = f"""WITH h AS ({HEAT_EPISODES}), s AS ({STRESS_EPISODES}),
f AS (SELECT s.coop_id, EXISTS (SELECT 1 FROM h WHERE h.coop_id = s.coop_id
                                AND s.start_time BETWEEN h.start_time AND h.end_time + INTERVAL 1 HOUR) AS hit FROM s)
SELECT coop_id, count(*) AS stress_episodes, count(*) FILTER (WHERE hit) AS during_heat,
       CAST(count(*) FILTER (WHERE hit) AS DOUBLE) / count(*) AS share
FROM f GROUP BY 1"""

ANOMALY_REVIEW = f"""WITH {_VALID_TELEMETRY}, {_VALID_ACOUSTIC.replace(_REG + ',', '')}, {_VALID_VISION.replace(_REG + ',', '')},
measured AS (
  SELECT coop_id, time, 'heat' AS kind, temperature AS value, temperature > 32 AS odd FROM valid_telemetry
  UNION ALL SELECT coop_id, time, 'ammonia', nh3_level, nh3_level > 20 FROM valid_telemetry
  UNION ALL SELECT coop_id, time, 'stress', stress_level, stress_level >= 0.75 FROM valid_acoustic
  UNION ALL SELECT coop_id, time, 'huddling', huddling_index, huddling_index >= 0.6 FROM valid_vision),
week AS (SELECT * FROM measured WHERE value IS NOT NULL AND time BETWEEN {AS_OF} - INTERVAL 7 DAY AND {AS_OF}),
shown AS (
  SELECT w.coop_id, w.kind, count(DISTINCT m.id) AS recordings
  FROM week w JOIN media_catalog m
    ON w.odd AND m.coop_id = w.coop_id AND w.time >= m.timestamp AND w.time < m.timestamp + INTERVAL 5 MINUTE
  GROUP BY ALL),
summary AS (
  SELECT coop_id, kind, count(*) AS readings, count(*) FILTER (odd) AS anomalies, min(time) FILTER (odd) AS first_time,
         max(time) FILTER (odd) AS last_time, CAST(max(value) AS DECIMAL(5,2)) AS peak
  FROM week GROUP BY ALL)
SELECT s.coop_id, s.kind, c.name AS coop_name, s.readings, s.anomalies, s.first_time, s.last_time, s.peak,
       coalesce(h.recordings, 0) AS recordings
FROM summary s LEFT JOIN shown h USING (coop_id, kind) LEFT JOIN coops c ON c.id = s.coop_id
WHERE s.anomalies > 0"""

COLD_COMPACT_ROUNDTRIP = """SELECT *, CAST(time AT TIME ZONE 'UTC' AS DATE) AS date,
       CAST(time AT TIME ZONE 'UTC' AS DATE) < DATE '2026-12-24' AS compacted
FROM telemetry"""


def _long_form(name: str, sql: str, measures: list[str]) -> str:
    rows = [f"SELECT '{name}' AS rollup, bucket, coop_id, '{m}' AS measure, CAST({m} AS DOUBLE) AS value FROM ({sql})" for m in measures]
    return " UNION ALL ".join(rows)


STREAM_STATUS = f"""WITH {_NEWEST_ROWS}
SELECT c.id AS coop_id, c.name AS coop_name, t.time AS climate_time, t.temperature, t.humidity, t.nh3_level,
       na.time AS acoustic_time, na.stress_level, na.peak_frequency,
       nv.time AS vision_time, nv.huddling_index, nv.bird_count, nv.active_birds
FROM coops c LEFT JOIN latest t ON t.coop_id = c.id LEFT JOIN na ON na.coop_id = c.id LEFT JOIN nv ON nv.coop_id = c.id"""

BUS_HEALTH = """WITH polls AS (SELECT slave_addr, time, bool_or(raw IS NULL) AS failed FROM register_log GROUP BY 1, 2),
numbered AS (SELECT *, sum(CASE WHEN failed THEN 0 ELSE 1 END) OVER (PARTITION BY slave_addr ORDER BY time) AS good FROM polls),
outages AS (SELECT slave_addr, good, count(*) AS n, min(time) AS start FROM numbered WHERE failed GROUP BY 1, 2),
worst AS (SELECT * FROM outages QUALIFY row_number() OVER (PARTITION BY slave_addr ORDER BY n DESC, start) = 1),
counts AS (SELECT slave_addr, count(*) AS polls, count(*) FILTER (WHERE failed) AS failed_polls, max(time) FILTER (WHERE NOT failed) AS last_good
           FROM polls GROUP BY 1)
SELECT slave_addr, m.coop_id, coalesce(c.polls, 0) AS polls, coalesce(c.failed_polls, 0) AS failed_polls, c.last_good,
       coalesce(w.n, 0) AS longest_outage, w.start AS outage_start
FROM counts c FULL JOIN sensor_map m USING (slave_addr) LEFT JOIN worst w USING (slave_addr)"""

MEDIA_VALIDATE = f"""WITH {_REG}, m AS (SELECT *, row_number() OVER (PARTITION BY id) AS copy FROM media_catalog)
SELECT coop_id, timestamp AS time, list_filter([
  CASE WHEN NOT coalesce(coop_id IN (SELECT id FROM reg), false) THEN 'unknown_coop' END,
  CASE WHEN audio_path IS NULL THEN 'audio_path_null' END,
  CASE WHEN inference_score < 0 OR inference_score > 100 THEN 'score_range' END,
  CASE WHEN copy > 1 THEN 'repeat' END], lambda r: r IS NOT NULL) AS reasons FROM m"""

QUALITY_REPORT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {coop_id} AS coop_id, reason, count(*) AS rows, min({time}) AS first_time, max({time}) AS last_time
FROM (SELECT *, unnest(reasons) AS reason FROM ({checked})) GROUP BY ALL"""
    for table, checked, coop_id, time in (
        ("telemetry", TELEMETRY_VALIDATE, "coop_id", "time"),
        ("acoustic_stress", ACOUSTIC_VALIDATE, "coop_id", "time"),
        ("vision_inference", VISION_VALIDATE, "coop_id", "time"),
        ("egg_yield", EGG_YIELD_VALIDATE, "coop_id", "time"),
        ("coops", COOPS_VALIDATE, "id", "created_at"),
        ("media_catalog", MEDIA_VALIDATE, "coop_id", "time"),
    )
)

STREAM_ROLLUP = " UNION ALL ".join(
    _long_form(name, sql, measures)
    for names, measures in (
        ((("telemetry_hourly", TELEMETRY_HOURLY), ("telemetry_daily", TELEMETRY_DAILY)), ["avg_temp", "avg_humidity", "avg_nh3"]),
        ((("acoustic_hourly", ACOUSTIC_HOURLY), ("acoustic_daily", ACOUSTIC_DAILY)), ["avg_stress", "avg_peak_freq", "total_vocalizations"]),
        ((("vision_hourly", VISION_HOURLY), ("vision_daily", VISION_DAILY)), ["avg_huddling", "avg_bird_count", "avg_active_birds"]),
    )
    for name, sql in names
)

REFERENCE_SQL: dict[str, str] = {
    "anomaly_review": ANOMALY_REVIEW,
    "stream_status": STREAM_STATUS,
    "bus_health": BUS_HEALTH,
    "quality_report": QUALITY_REPORT,
    "cold_compact_roundtrip": COLD_COMPACT_ROUNDTRIP,
    "stream_rollup": STREAM_ROLLUP,
    "telemetry_validate": TELEMETRY_VALIDATE,
    "acoustic_validate": ACOUSTIC_VALIDATE,
    "vision_validate": VISION_VALIDATE,
    "egg_yield_validate": EGG_YIELD_VALIDATE,
    "coops_validate": COOPS_VALIDATE,
    "status_bands": STATUS_BANDS,
    "yield_correlation": YIELD_CORRELATION,
    "nearest_neighbour": NEAREST_NEIGHBOUR,
    "huddling_index": HUDDLING_INDEX,
    "active_birds": ACTIVE_BIRDS,
    "fact_table_append": FACT_TABLE_APPEND,
    "financial_summary": FINANCIAL_SUMMARY,
    "reading_assemble": READING_ASSEMBLE,
    "telemetry_ingest": TELEMETRY_INGEST,
    "yield_ingest": YIELD_INGEST,
    "vision_scoring": VISION_SCORING,
    "cold_compact": COLD_COMPACT,
    "coop_lookup": COOP_LOOKUP,
    "coop_detail": COOP_DETAIL,
    "stream_telemetry": TELEMETRY_INGEST,
    "stream_vision": VISION_SCORING,
    "stream_latest": STREAM_LATEST,
    "stream_alerts": STREAM_ALERTS,
    "telemetry_hourly": TELEMETRY_HOURLY,
    "telemetry_daily": TELEMETRY_DAILY,
    "acoustic_hourly": ACOUSTIC_HOURLY,
    "acoustic_daily": ACOUSTIC_DAILY,
    "vision_hourly": VISION_HOURLY,
    "vision_daily": VISION_DAILY,
    "telemetry_history": TELEMETRY_HISTORY,
    "telemetry_extremes_hourly": TELEMETRY_EXTREMES_HOURLY,
    "vision_summary_daily": VISION_SUMMARY_DAILY,
    "stress_history": STRESS_HISTORY,
    "telemetry_latest": TELEMETRY_LATEST,
    "stress_live": STRESS_LIVE,
    "coop_status": COOP_STATUS,
    "coop_matrix": COOP_MATRIX,
    "threshold_alerts": THRESHOLD_ALERTS,
    "silent_coops": SILENT_COOPS,
    "incident_count": INCIDENT_COUNT,
    "yield_totals": YIELD_TOTALS,
    "yield_history": YIELD_HISTORY,
    "yield_forecast": YIELD_FORECAST,
    "egg_quality_rates": EGG_QUALITY_RATES,
    "lay_rate": LAY_RATE,
    "activity_ratio": ACTIVITY_RATIO,
    "stress_class": STRESS_CLASS,
    "huddle_class": HUDDLE_CLASS,
    "coop_registry": COOP_REGISTRY,
    "orphan_check": ORPHAN_CHECK,
    "ingest_freshness": INGEST_FRESHNESS,
    "key_check": KEY_CHECK,
    "cascade_purge": CASCADE_PURGE,
    "open_alerts": OPEN_ALERTS,
    "frame_sample": FRAME_SAMPLE,
    "reading_gaps": READING_GAPS,
    "heat_episodes": HEAT_EPISODES,
    "stress_episodes": STRESS_EPISODES,
    "stress_climate_overlap": STRESS_CLIMATE_OVERLAP,
    "register_decode": REGISTER_DECODE,
    "media_triage": MEDIA_TRIAGE,
}
