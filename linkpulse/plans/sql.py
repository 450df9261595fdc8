"""SQL (DuckDB dialect) stating what several named queries return.

Each constant is a standalone query over the tables registered as views
under their names (``kpi_topic``, ``kpi_windows``, ``lake_objects``,
``alert_rules``). The
tests run them in DuckDB and compare with the Spark results. Queries whose
output depends on the clock, a random model or a stream have none.
"""

from __future__ import annotations

SILVER_KPIS = """
SELECT "window"."start" AS window_start, client_id, device_id, avg_latency, avg_throughput,
       avg_availability, n_anomalies, n_samples
FROM kpi_windows
"""

CLIENT_WINDOWS = f"""
SELECT * FROM ({SILVER_KPIS}) s
WHERE client_id = (SELECT min(client_id) FROM kpi_windows)
"""

CLIENT_LIST = """
SELECT CAST(row_number() OVER (ORDER BY client_id) AS INTEGER) AS position, client_id
FROM (SELECT DISTINCT client_id FROM kpi_windows WHERE client_id IS NOT NULL) d
"""

DEVICE_LIST = """
SELECT CAST(row_number() OVER (ORDER BY device_id) AS INTEGER) AS position, device_id
FROM (SELECT DISTINCT device_id FROM kpi_windows WHERE device_id IS NOT NULL) d
"""

SILVER_PREVIEW = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY window_start, client_id, device_id, n_samples, avg_latency,
              avg_throughput, avg_availability, n_anomalies) AS INTEGER) AS position, *
  FROM ({SILVER_KPIS}) s
) p WHERE position <= 10
"""

_PROFILE_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM kpi_windows"
    for c in ["avg_latency", "avg_throughput", "avg_availability", "n_anomalies", "n_samples"]
)

SILVER_PROFILE = f"""
WITH long AS ({_PROFILE_LONG}),
names AS (SELECT * FROM (VALUES ('avg_latency', 0), ('avg_throughput', 1), ('avg_availability', 2),
                                ('n_anomalies', 3), ('n_samples', 4)) t(column_name, ord))
SELECT n.column_name, (SELECT count(*) FROM kpi_windows) AS table_rows, count(l.value) AS n,
       avg(l.value) AS mean, stddev_samp(l.value) AS std, min(l.value) AS min,
       quantile_cont(l.value, 0.25) AS p25, quantile_cont(l.value, 0.5) AS p50,
       quantile_cont(l.value, 0.75) AS p75, max(l.value) AS max
FROM names n LEFT JOIN long l ON l.column_name = n.column_name
GROUP BY n.column_name, n.ord ORDER BY n.ord
"""

DEVICE_STATS = """
SELECT device_id,
       round_even(avg(avg_latency) * 10, 0) / 10 AS avg_latency,
       round_even(avg(avg_throughput) * 10, 0) / 10 AS avg_throughput,
       round_even(avg(avg_availability) * 10, 0) / 10 AS avg_availability,
       CAST(coalesce(sum(n_anomalies), 0) AS BIGINT) AS n_anomalies
FROM kpi_windows WHERE device_id IS NOT NULL GROUP BY device_id
"""

METRIC_SERIES = """
SELECT device_id,
       CAST(row_number() OVER (PARTITION BY device_id ORDER BY "window"."start", avg_latency NULLS LAST)
            AS INTEGER) AS seq,
       "window"."start" AS window_start, avg_latency AS value
FROM kpi_windows WHERE device_id IS NOT NULL
ORDER BY device_id, seq
"""

GOLD_ROWS = """
SELECT client_id,
       round(avg(avg_latency) * 100) / 100 AS avg_latency,
       round(avg(avg_throughput) * 100) / 100 AS avg_throughput,
       round(avg(avg_availability) * 100) / 100 AS avg_availability,
       CAST(sum(n_anomalies) AS BIGINT) AS total_anomalies,
       CAST(sum(n_samples) AS BIGINT) AS total_samples
FROM kpi_windows GROUP BY client_id
"""

OVERVIEW = f"""
SELECT round_even(avg(avg_latency) * 10, 0) / 10 AS avg_latency,
       round_even(avg(avg_throughput) * 10, 0) / 10 AS avg_throughput,
       round_even(avg(avg_availability) * 10, 0) / 10 AS avg_availability,
       CAST(coalesce(sum(total_anomalies), 0) AS BIGINT) AS total_anomalies
FROM ({GOLD_ROWS}) g
"""

CLIENT_TABLE = f"""
SELECT client_id AS client, avg_latency AS latency_ms, avg_throughput AS throughput_mbps,
       avg_availability AS availability_pct, total_anomalies AS anomalies, total_samples AS samples
FROM ({GOLD_ROWS}) g
"""

THROUGHPUT_SHARE = f"""
WITH g AS ({GOLD_ROWS})
SELECT client_id, avg_throughput * 100.0 / nullif((SELECT sum(avg_throughput) FROM g), 0) AS share_pct FROM g
"""

AVAILABILITY_RANKING = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_availability NULLS LAST, client_id NULLS LAST) AS INTEGER)
         AS position, client_id, avg_availability
FROM ({GOLD_ROWS}) g
"""

ELIGIBLE_SERIES = """
SELECT device_id, count(*) AS n_rows FROM kpi_windows
WHERE device_id IS NOT NULL GROUP BY device_id HAVING count(*) >= 10
"""

FUTURE_GRID = """
SELECT device_id, CAST(k AS INTEGER) AS step_no, last_start + k * INTERVAL 1 MINUTE AS forecast_ts
FROM (SELECT device_id, max("window"."start") AS last_start FROM kpi_windows
      WHERE device_id IS NOT NULL GROUP BY device_id) d, range(1, 31) t(k)
"""

DEVICE_OWNER = """
SELECT device_id, client_id FROM (
  SELECT device_id, client_id,
         row_number() OVER (PARTITION BY device_id ORDER BY "window"."start", client_id NULLS LAST) AS rn
  FROM kpi_windows WHERE device_id IS NOT NULL) r
WHERE rn = 1
"""

_LINE_STATS = """
WITH base AS (
  SELECT device_id, "window"."start" AS ws, epoch_us("window"."start") / 1e6 AS x,
         avg_latency, avg_throughput, avg_availability
  FROM kpi_windows WHERE device_id IS NOT NULL),
stats AS (
  SELECT device_id, max(ws) AS last_start,
         regr_count(avg_latency, x) AS l_n, regr_slope(avg_latency, x) AS l_s,
         regr_avgx(avg_latency, x) AS l_x, regr_avgy(avg_latency, x) AS l_y,
         regr_count(avg_throughput, x) AS t_n, regr_slope(avg_throughput, x) AS t_s,
         regr_avgx(avg_throughput, x) AS t_x, regr_avgy(avg_throughput, x) AS t_y,
         regr_count(avg_availability, x) AS a_n, regr_slope(avg_availability, x) AS a_s,
         regr_avgx(avg_availability, x) AS a_x, regr_avgy(avg_availability, x) AS a_y
  FROM base GROUP BY device_id HAVING count(*) >= 10),
per_metric AS (
  SELECT device_id, last_start, 'latency' AS metric, l_n AS n, l_s AS slope, l_x AS xbar, l_y AS ybar FROM stats
  UNION ALL
  SELECT device_id, last_start, 'throughput', t_n, t_s, t_x, t_y FROM stats
  UNION ALL
  SELECT device_id, last_start, 'availability', a_n, a_s, a_x, a_y FROM stats),
long AS (
  SELECT device_id, metric, last_start + k * INTERVAL 1 MINUTE AS forecast_ts,
         ybar + coalesce(slope, 0.0) * ((epoch_us(last_start) + k * 60000000) / 1e6 - xbar) AS pred
  FROM per_metric, range(1, 31) t(k) WHERE n >= 2)
"""

FORECAST_LINEAR_LONG = _LINE_STATS + "SELECT device_id, metric, forecast_ts, pred FROM long"

_ALIGNED = """,
aligned AS (
  SELECT device_id, forecast_ts,
         max(CASE WHEN metric = 'latency' THEN pred END) AS latency_pred,
         max(CASE WHEN metric = 'throughput' THEN pred END) AS throughput_pred,
         max(CASE WHEN metric = 'availability' THEN pred END) AS availability_pred
  FROM long GROUP BY device_id, forecast_ts
  HAVING count(*) FILTER (WHERE metric = 'latency') > 0
     AND count(*) FILTER (WHERE metric = 'throughput') > 0
     AND count(*) FILTER (WHERE metric = 'availability') > 0)
"""

ALIGN_FORECASTS = _LINE_STATS + _ALIGNED + (
    "SELECT device_id, forecast_ts, latency_pred, throughput_pred, availability_pred FROM aligned"
)


def _alert(metric: str) -> str:
    rule = f"(SELECT {{}} FROM alert_rules WHERE metric = '{metric}')"
    return (
        f"CASE {rule.format('direction')} WHEN 'above' THEN {metric}_pred > {rule.format('threshold')} "
        f"ELSE {metric}_pred < {rule.format('threshold')} END"
    )


_FORECAST_ROWS = (
    _LINE_STATS
    + _ALIGNED
    + f""",
owner AS ({DEVICE_OWNER}),
forecasts AS (
  SELECT o.client_id, a.device_id, a.forecast_ts,
         a.latency_pred, {_alert('latency')} AS latency_alert,
         a.throughput_pred, {_alert('throughput')} AS throughput_alert,
         a.availability_pred, {_alert('availability')} AS availability_alert
  FROM aligned a JOIN owner o ON o.device_id = a.device_id),
wide AS (
  SELECT *, (latency_alert OR throughput_alert OR availability_alert) AS any_alert FROM forecasts)
"""
)

FORECAST_LINEAR = _FORECAST_ROWS + """
SELECT client_id, device_id, forecast_ts, latency_pred, latency_alert, throughput_pred, throughput_alert,
       availability_pred, availability_alert, any_alert FROM wide
"""

ALERT_COUNTS = _FORECAST_ROWS + """
SELECT device_id, any_value(client_id) AS client_id, count(*) FILTER (WHERE any_alert) AS n_alerts,
       count(*) FILTER (WHERE any_alert) > 0 AS has_alert
FROM wide GROUP BY device_id
"""

ALERT_STATUS = _FORECAST_ROWS + """
SELECT count(*) FILTER (WHERE any_alert) AS n_alerts, count(*) FILTER (WHERE any_alert) > 0 AS has_alert
FROM wide
"""

FORECAST_SERIES = _FORECAST_ROWS + """
SELECT device_id, forecast_ts, latency_pred AS value FROM wide ORDER BY device_id, forecast_ts
"""

OUTLIER_FLAGS_STANDIN = """
WITH s AS (SELECT *, avg_latency AS score FROM kpi_windows),
c AS (SELECT quantile_cont(score, 0.95) AS cut FROM s)
SELECT client_id, device_id, "window"."start" AS window_start, avg_latency, avg_throughput, avg_availability,
       n_anomalies, n_samples, coalesce(score > (SELECT cut FROM c), false) AS is_outlier, score
FROM s
"""

OUTLIER_RATE = f"""
SELECT CAST(count(*) FILTER (WHERE is_outlier) AS BIGINT) AS n_flagged, count(*) AS n_windows,
       coalesce(100.0 * count(*) FILTER (WHERE is_outlier) / nullif(count(*), 0), 0.0) AS rate_pct
FROM ({OUTLIER_FLAGS_STANDIN}) o
"""

OUTLIERS_BY_DEVICE = f"""
SELECT CAST(row_number() OVER (ORDER BY n_flagged, device_id) AS INTEGER) AS position, device_id, n_flagged
FROM (SELECT device_id, count(*) AS n_flagged FROM ({OUTLIER_FLAGS_STANDIN}) o
      WHERE is_outlier AND device_id IS NOT NULL GROUP BY device_id) c
"""

OUTLIER_DETAILS = f"""
SELECT client_id, device_id, round_even(avg_latency * 10, 0) / 10 AS avg_latency,
       round_even(avg_throughput * 10, 0) / 10 AS avg_throughput,
       round_even(avg_availability * 10, 0) / 10 AS avg_availability, n_anomalies
FROM ({OUTLIER_FLAGS_STANDIN}) o WHERE is_outlier
"""

OUTLIER_POINTS = f"""
SELECT avg_latency, avg_throughput, is_outlier FROM ({OUTLIER_FLAGS_STANDIN}) o
"""

LAKE_DATA_FILES = """
SELECT object_uri, object_key, size_bytes, modified_at FROM lake_objects
WHERE bucket = 'silver' AND starts_with(object_key, 'kpi_windows/') AND size_bytes > 0
  AND NOT regexp_matches(substr(object_key, 13), '(^|/)[_.]')
"""

NEWEST_FILE = """
SELECT bucket, object_key, modified_at, size_bytes FROM (
  SELECT *, row_number() OVER (PARTITION BY bucket ORDER BY modified_at DESC, object_key) AS rn
  FROM lake_objects) r
WHERE rn = 1
"""

def _text_field(wire: str) -> str:
    path = f"'$.{wire}'"
    return (
        f"CASE WHEN json_type(j, {path}) = 'VARCHAR' THEN json_extract_string(j, {path}) "
        f"WHEN json_type(j, {path}) <> 'NULL' THEN CAST(json_extract(j, {path}) AS VARCHAR) END"
    )


def _double_field(wire: str) -> str:
    path = f"'$.{wire}'"
    return (
        f"CASE WHEN json_type(j, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, {path}) AS DOUBLE) "
        f"WHEN json_type(j, {path}) = 'VARCHAR' AND json_extract_string(j, {path}) IN ('NaN', 'Infinity', '-Infinity') "
        f"THEN CAST(json_extract_string(j, {path}) AS DOUBLE) END"
    )


# Topic records decoded: a payload is one JSON object or nothing; numbers and
# booleans of the wrong JSON type are null; event time only from ISO-8601 text.
_READINGS = f"""
WITH raw AS (
  SELECT topic_partition, msg_offset, broker_ts, try(decode(value)) AS txt FROM kpi_topic),
obj AS (
  SELECT *, CASE WHEN coalesce(json_valid(txt), false) AND try(json_type(txt)) = 'OBJECT' THEN txt END AS j
  FROM raw),
fields AS (
  SELECT topic_partition, msg_offset, broker_ts,
         {_text_field('timestamp')} AS ts_text,
         {_text_field('client_id')} AS client_id,
         {_text_field('equipement_id')} AS device_id,
         {_double_field('latence_ms')} AS latency_ms,
         {_double_field('debit_mbps')} AS throughput_mbps,
         {_double_field('disponibilite_pct')} AS availability_pct,
         CASE WHEN json_type(j, '$.est_anomalie') = 'BOOLEAN'
              THEN CAST(json_extract(j, '$.est_anomalie') AS BOOLEAN) END AS is_anomaly
  FROM obj),
readings AS (
  SELECT *, CASE WHEN regexp_full_match(ts_text,
                 '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}:\\d{{2}})?')
            THEN try_cast(CASE WHEN regexp_matches(ts_text, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN ts_text
                               ELSE ts_text || '+00:00' END AS TIMESTAMPTZ) END AS event_time
  FROM fields)
"""


def _rollup(width_us: int) -> str:
    return f""",
timed AS (
  SELECT *, epoch_us(event_time) - (epoch_us(event_time) % {width_us}) AS start_us
  FROM readings WHERE event_time IS NOT NULL),
windows AS (
  SELECT {{'start': make_timestamp(start_us), 'end': make_timestamp(start_us + {width_us})}} AS "window",
         client_id, device_id, avg(latency_ms) AS avg_latency, avg(throughput_mbps) AS avg_throughput,
         avg(availability_pct) AS avg_availability, CAST(sum(CAST(is_anomaly AS INTEGER)) AS BIGINT) AS n_anomalies,
         count(*) AS n_samples
  FROM timed GROUP BY start_us, client_id, device_id)
"""


_TOPIC_GOLD = """
SELECT client_id,
       round(avg(avg_latency) * 100) / 100 AS avg_latency,
       round(avg(avg_throughput) * 100) / 100 AS avg_throughput,
       round(avg(avg_availability) * 100) / 100 AS avg_availability,
       CAST(sum(n_anomalies) AS BIGINT) AS total_anomalies,
       CAST(sum(n_samples) AS BIGINT) AS total_samples
FROM windows GROUP BY client_id
"""

BACKFILL_SILVER = _READINGS + _rollup(60_000_000) + "SELECT * FROM windows"
READINGS_ROLLUP_DAY = _READINGS + _rollup(86_400_000_000) + "SELECT * FROM windows"
TOPIC_CLIENT_SUMMARY = _READINGS + _rollup(60_000_000) + _TOPIC_GOLD
DAILY_CLIENT_SUMMARY = _READINGS + _rollup(86_400_000_000) + _TOPIC_GOLD

LATE_ROWS_DROPPED = _READINGS + """,
timed AS (SELECT *, epoch_us(event_time) AS ev FROM readings WHERE event_time IS NOT NULL),
w1 AS (SELECT max(ev) - 120000000 AS w FROM timed WHERE broker_ts < TIMESTAMPTZ '2026-11-02 03:00:00+00')
SELECT make_timestamp((SELECT w FROM w1)) AS watermark_run1,
       count(*) AS rows_run2,
       coalesce(count(*) FILTER (WHERE ev - (ev % 60000000) + 60000000 <= (SELECT w FROM w1)), 0) AS rows_dropped
FROM timed WHERE broker_ts >= TIMESTAMPTZ '2026-11-02 03:00:00+00'
"""


WINDOW_AGGS = """{'start': make_timestamp(start_us), 'end': make_timestamp(start_us + 60000000)} AS "window",
         client_id, device_id, avg(latency_ms) AS avg_latency, avg(throughput_mbps) AS avg_throughput,
         avg(availability_pct) AS avg_availability, CAST(sum(CAST(is_anomaly AS INTEGER)) AS BIGINT) AS n_anomalies,
         count(*) AS n_samples"""

# Decoded readings with event time in microseconds and minute window start.
TIMED_READINGS = _READINGS + """,
timed AS (
  SELECT *, epoch_us(event_time) AS ev, epoch_us(event_time) - (epoch_us(event_time) % 60000000) AS start_us
  FROM readings WHERE event_time IS NOT NULL)
"""

# One streaming run to the end closes the windows ending at or before the
# latest event time minus 2 minutes.
INGEST_SILVER = TIMED_READINGS + """
SELECT """ + WINDOW_AGGS + """
FROM timed GROUP BY start_us, client_id, device_id
HAVING start_us + 60000000 <= (SELECT max(ev) - 120000000 FROM timed)
"""


# Rows written per serving table; the model forecasts cover the same devices
# as the straight line, 30 rows each, so both jobs write the same counts.
# A Silver stream restarted at 03:00 UTC broker time keeps the first run's closed windows (its rows only),
# then every window that closes between the first run's watermark W1 and the final one W2.
_RUNS = TIMED_READINGS + """,
runs AS (SELECT *, broker_ts < TIMESTAMPTZ '2026-11-02 03:00:00+00' AS run1 FROM timed),
marks AS (SELECT max(ev) FILTER (WHERE run1) - 120000000 AS w1, max(ev) - 120000000 AS w2 FROM runs),
restarted AS (
  SELECT """ + WINDOW_AGGS + """
  FROM runs, marks
  WHERE (w1 IS NOT NULL AND run1 AND start_us + 60000000 <= w1)
     OR ((w1 IS NULL OR start_us + 60000000 > w1) AND start_us + 60000000 <= w2)
  GROUP BY start_us, client_id, device_id),
backfill AS (
  SELECT start_us, """ + WINDOW_AGGS + """
  FROM runs GROUP BY start_us, client_id, device_id)
"""

INGEST_RESTART = _RUNS + "SELECT * FROM restarted"

LATE_WINDOW_GAPS = _RUNS + """
SELECT b."window", b.client_id, b.device_id, b.n_samples AS n_backfill,
       coalesce(r.n_samples, 0) AS n_stream, b.n_samples - coalesce(r.n_samples, 0) AS n_lost
FROM backfill b LEFT JOIN restarted r
  ON b."window" = r."window" AND b.client_id IS NOT DISTINCT FROM r.client_id
 AND b.device_id IS NOT DISTINCT FROM r.device_id
WHERE b.start_us + 60000000 <= (SELECT w2 FROM marks) AND b.n_samples <> coalesce(r.n_samples, 0)
"""

MERGE_SILVER = _READINGS + _rollup(60_000_000) + """,
every AS (SELECT * FROM kpi_windows UNION ALL BY NAME SELECT * FROM windows)
SELECT * EXCLUDE place FROM (
  SELECT *, row_number() OVER (
    PARTITION BY "window", client_id, device_id
    ORDER BY n_samples DESC NULLS LAST, avg_latency DESC NULLS LAST, avg_throughput DESC NULLS LAST,
             avg_availability DESC NULLS LAST, n_anomalies DESC NULLS LAST) AS place
  FROM every)
WHERE place = 1
"""

SILENT_DEVICES = _READINGS + """,
sent AS (SELECT *, translate(trim(device_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS device FROM readings),
following AS (
  SELECT *, lead(broker_ts, 1, (SELECT max(broker_ts) FROM kpi_topic)) OVER (
    PARTITION BY device ORDER BY broker_ts, topic_partition, msg_offset) AS next_ts
  FROM sent WHERE device <> '')
SELECT device_id, client_id, broker_ts AS last_seen, broker_ts + INTERVAL 5 MINUTE AS alarm_at
FROM following WHERE next_ts - broker_ts > INTERVAL 5 MINUTE
"""

CHART_SERIES = """
WITH long AS (
  SELECT device_id, m.metric, epoch_us("window"."start") AS us, m.value
  FROM kpi_windows, unnest([{'metric': 'latency', 'value': avg_latency}, {'metric': 'throughput', 'value': avg_throughput},
                            {'metric': 'availability', 'value': avg_availability}]) AS t(m)
  WHERE device_id IS NOT NULL AND isfinite(m.value)),
cut AS (
  SELECT *, ((us - min(us) OVER d) * 200) // (max(us) OVER d - min(us) OVER d + 60000000) AS slice
  FROM long WINDOW d AS (PARTITION BY device_id, metric)),
ends AS (
  SELECT *, row_number() OVER (s ORDER BY value, us) AS low, row_number() OVER (s ORDER BY value DESC, us) AS high
  FROM cut WINDOW s AS (PARTITION BY device_id, metric, slice))
SELECT DISTINCT device_id, metric, make_timestamp(us) AS window_start, value FROM ends WHERE low = 1 OR high = 1
"""

PUBLISH_SERVING = _FORECAST_ROWS + """,
counts AS (
  SELECT 'silver_kpis' AS table_name, (SELECT count(*) FROM kpi_windows) AS rows_written
  UNION ALL SELECT 'gold_resume_client', (SELECT count(*) FROM (SELECT DISTINCT client_id FROM kpi_windows) c)
  UNION ALL SELECT 'ml_anomalies', (SELECT count(*) FROM kpi_windows)
  UNION ALL SELECT 'ml_predictions', (SELECT count(*) FROM wide))
SELECT table_name, rows_written FROM counts
UNION ALL SELECT 'total', sum(rows_written) FROM counts
"""

INGEST_LAG = _READINGS + """
SELECT topic_partition, count(*) AS n_records, count(event_time) AS n_timed,
       quantile_cont((epoch_us(broker_ts) - epoch_us(event_time)) / 1e6, 0.5) AS lag_p50_s,
       quantile_cont((epoch_us(broker_ts) - epoch_us(event_time)) / 1e6, 0.95) AS lag_p95_s,
       max((epoch_us(broker_ts) - epoch_us(event_time)) / 1e6) AS lag_max_s,
       count(*) FILTER (WHERE (epoch_us(broker_ts) - epoch_us(event_time)) / 1e6 > 120) AS n_late
FROM readings GROUP BY topic_partition
"""

FORECAST_BACKTEST = """
WITH base AS (
  SELECT device_id, epoch_us("window"."start") AS us, m.metric, m.y
  FROM kpi_windows,
       (SELECT unnest([{'metric': 'latency', 'y': avg_latency}, {'metric': 'throughput', 'y': avg_throughput},
                       {'metric': 'availability', 'y': avg_availability}]) AS m)
  WHERE device_id IS NOT NULL),
marked AS (
  SELECT device_id, metric, y, us / 1e6 AS x,
         us > max(us) OVER (PARTITION BY device_id) - 1800000000 AS is_test
  FROM base),
train AS (
  SELECT device_id, metric, regr_count(y, x) AS n_train, regr_slope(y, x) AS slope,
         regr_avgx(y, x) AS xbar, regr_avgy(y, x) AS ybar
  FROM marked WHERE NOT is_test AND y IS NOT NULL GROUP BY device_id, metric HAVING regr_count(y, x) >= 2)
SELECT t.device_id, t.metric, t.n_train, count(*) AS n_holdout,
       avg(abs(t.ybar + coalesce(t.slope, 0.0) * (m.x - t.xbar) - m.y)) AS mae,
       avg(t.ybar + coalesce(t.slope, 0.0) * (m.x - t.xbar) - m.y) AS bias
FROM train t JOIN marked m ON m.device_id = t.device_id AND m.metric = t.metric
WHERE m.is_test AND m.y IS NOT NULL
GROUP BY t.device_id, t.metric, t.n_train
"""


SILVER_GAPS = """
WITH starts AS (
  SELECT DISTINCT device_id, CAST(epoch_us("window"."start") // 60000000 AS BIGINT) AS m
  FROM kpi_windows WHERE device_id IS NOT NULL),
gaps AS (
  SELECT device_id, m, m - lag(m) OVER (PARTITION BY device_id ORDER BY m) - 1 AS gap FROM starts)
SELECT device_id, count(*) AS n_windows, make_timestamp(min(m) * 60000000) AS first_start,
       make_timestamp(max(m) * 60000000) AS last_start, max(m) - min(m) + 1 AS span_minutes,
       max(m) - min(m) + 1 - count(*) AS missing_minutes, coalesce(max(gap), 0) AS longest_gap_minutes
FROM gaps GROUP BY device_id
"""

CLIENT_DEVICE_MOVES = """
WITH per_owner AS (
  SELECT device_id, client_id, min("window"."start") AS first_seen, max("window"."start") AS last_seen,
         count(*) AS n_windows
  FROM kpi_windows WHERE device_id IS NOT NULL AND client_id IS NOT NULL GROUP BY device_id, client_id)
SELECT * FROM per_owner
WHERE device_id IN (SELECT device_id FROM per_owner GROUP BY device_id HAVING count(*) > 1)
"""


CLIENT_AVAILABILITY_BREACHES = """
SELECT client_id, CAST(make_timestamp((epoch_us("window"."start") // 86400000000) * 86400000000) AS DATE) AS day,
       count(*) AS n_windows, count(*) FILTER (WHERE avg_availability < 95) AS n_breaches,
       count(*) FILTER (WHERE avg_availability < 95) * 100.0 / count(*) AS breach_pct
FROM kpi_windows GROUP BY client_id, day
"""

ALERT_ONSET = _FORECAST_ROWS + """,
flags AS (
  SELECT device_id, client_id, forecast_ts, 'latency' AS metric, latency_alert AS alert FROM wide
  UNION ALL SELECT device_id, client_id, forecast_ts, 'throughput', throughput_alert FROM wide
  UNION ALL SELECT device_id, client_id, forecast_ts, 'availability', availability_alert FROM wide)
SELECT device_id, client_id, metric, min(forecast_ts) AS first_alert_ts, count(*) AS alert_minutes
FROM flags WHERE alert GROUP BY device_id, client_id, metric
"""

MAINTENANCE_PLAN = """
WITH watched AS (
  SELECT device_id, epoch_us("window"."start") // 3600000000 AS h,
         unnest([{'c': 'avg_latency', 'v': avg_latency}, {'c': 'avg_throughput', 'v': avg_throughput},
                 {'c': 'avg_availability', 'v': avg_availability}], recursive := true)
  FROM kpi_windows WHERE device_id IS NOT NULL AND "window"."start" IS NOT NULL),
levels AS (SELECT device_id, c, h, median(v) AS level FROM watched WHERE isfinite(v) GROUP BY device_id, c, h),
changes AS (
  SELECT device_id, c, median((b.level - a.level) / ((b.h - a.h) // 24)) AS change_per_day
  FROM levels a JOIN levels b USING (device_id, c) WHERE b.h > a.h AND (b.h - a.h) % 24 = 0 GROUP BY device_id, c),
latest AS (
  SELECT device_id, c, median(level) AS level
  FROM (SELECT *, max(h) OVER (PARTITION BY device_id, c) AS last FROM levels) WHERE h > last - 24 GROUP BY device_id, c)
SELECT device_id, metric, level, change_per_day,
       CASE WHEN (direction = 'above' AND level > threshold) OR (direction = 'below' AND level < threshold) THEN 0
            WHEN (direction = 'above' AND change_per_day > 0) OR (direction = 'below' AND change_per_day < 0)
            THEN abs(threshold - level) / abs(change_per_day) END AS days_left
FROM changes JOIN latest USING (device_id, c) JOIN alert_rules ON source_column = c
"""

LIVE_DRIFT = f"""
WITH live AS ({INGEST_SILVER}),
sides AS (SELECT 1 AS old, device_id, avg_latency, avg_throughput, avg_availability FROM kpi_windows
          UNION ALL SELECT 0, device_id, avg_latency, avg_throughput, avg_availability FROM live),
long AS (
  SELECT old, device_id, unnest([{{'metric': 'latency', 'v': avg_latency}}, {{'metric': 'throughput', 'v': avg_throughput}},
                                 {{'metric': 'availability', 'v': avg_availability}}], recursive := true) FROM sides),
series AS (
  SELECT old, NULL AS device_id, metric, v FROM long WHERE isfinite(v)
  UNION ALL SELECT old, device_id, metric, v FROM long WHERE isfinite(v) AND device_id IS NOT NULL),
shares AS (
  SELECT device_id, metric, sum(old) OVER every AS n_history, sum(1 - old) OVER every AS n_live,
         sum(old) OVER upto AS old_upto, sum(1 - old) OVER upto AS new_upto
  FROM series WINDOW every AS (PARTITION BY device_id, metric), upto AS (PARTITION BY device_id, metric ORDER BY v))
SELECT device_id, metric, CAST(n_history AS BIGINT) AS n_history, CAST(n_live AS BIGINT) AS n_live,
       max(abs(old_upto / n_history - new_upto / n_live)) AS distance
FROM shares WHERE n_history > 0 AND n_live > 0 GROUP BY device_id, metric, n_history, n_live
"""


_BY_QUERY = {
    "maintenance_plan": MAINTENANCE_PLAN,
    "live_drift": LIVE_DRIFT,
    "silver_kpis": SILVER_KPIS,
    "ingest_restart": INGEST_RESTART,
    "late_window_gaps": LATE_WINDOW_GAPS,
    "merge_silver": MERGE_SILVER,
    "silent_devices": SILENT_DEVICES,
    "chart_series": CHART_SERIES,
    "client_windows": CLIENT_WINDOWS,
    "client_list": CLIENT_LIST,
    "device_list": DEVICE_LIST,
    "silver_preview": SILVER_PREVIEW,
    "silver_profile": SILVER_PROFILE,
    "device_stats": DEVICE_STATS,
    "metric_series": METRIC_SERIES,
    "overview": OVERVIEW,
    "client_table": CLIENT_TABLE,
    "throughput_share": THROUGHPUT_SHARE,
    "availability_ranking": AVAILABILITY_RANKING,
    "eligible_series": ELIGIBLE_SERIES,
    "future_grid": FUTURE_GRID,
    "device_owner": DEVICE_OWNER,
    "forecast_linear_long": FORECAST_LINEAR_LONG,
    "align_forecasts": ALIGN_FORECASTS,
    "forecast_linear": FORECAST_LINEAR,
    "alert_counts": ALERT_COUNTS,
    "alert_status": ALERT_STATUS,
    "forecast_series": FORECAST_SERIES,
    "outlier_flags_standin": OUTLIER_FLAGS_STANDIN,
    "outlier_rate": OUTLIER_RATE,
    "outliers_by_device": OUTLIERS_BY_DEVICE,
    "outlier_details": OUTLIER_DETAILS,
    "outlier_points": OUTLIER_POINTS,
    "lake_data_files": LAKE_DATA_FILES,
    "newest_file": NEWEST_FILE,
    "backfill_silver": BACKFILL_SILVER,
    "readings_rollup_day": READINGS_ROLLUP_DAY,
    "topic_client_summary": TOPIC_CLIENT_SUMMARY,
    "daily_client_summary": DAILY_CLIENT_SUMMARY,
    "late_rows_dropped": LATE_ROWS_DROPPED,
    "ingest_silver": INGEST_SILVER,
    "serving_client_kpis": SILVER_KPIS,
    "publish_serving": PUBLISH_SERVING,
    "refresh_all": PUBLISH_SERVING,
    "ingest_lag": INGEST_LAG,
    "forecast_backtest": FORECAST_BACKTEST,
    "silver_gaps": SILVER_GAPS,
    "client_device_moves": CLIENT_DEVICE_MOVES,
    "client_availability_breaches": CLIENT_AVAILABILITY_BREACHES,
    "alert_onset": ALERT_ONSET,
}


def expected_sql() -> dict[str, str]:
    """Query name -> SQL stating its result, for the queries SQL can state exactly."""
    return dict(_BY_QUERY)
