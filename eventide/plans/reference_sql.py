"""Reference SQL (DuckDB dialect) stating what several batch jobs return.

Each constant is a self-contained query over views named after the stored
tables (``measurements``, ``payloads``, ``state_config``, ``value_config``,
``event_store``). The test-suite runs them in DuckDB and compares the rows
with the Spark jobs of the same name. Epoch-ms instants become timestamps with
``make_timestamp(ms * 1000)`` (exact), never ``epoch_ms`` arithmetic that rounds.
"""

from __future__ import annotations

# Shared building blocks --------------------------------------------------------

_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_USABLE = """
rec AS (SELECT * FROM measurements WHERE q AND regexp_full_match(t, '[0-9]+')),
usable AS (
  SELECT min(seq) AS seq, id, v, TRY_CAST(t AS BIGINT) AS t FROM rec GROUP BY id, t, v
),
grp AS (SELECT id AS group_id, tag_uuid FROM state_config WHERE method = 'discrete'),
sr AS (
  SELECT g.group_id, u.seq, u.t, u.v FROM usable u JOIN grp g ON u.id = g.tag_uuid WHERE u.v IS NOT NULL
),
events AS (
  SELECT group_id AS state_config_id, v AS event_name, t AS ts_start, nt AS ts_end
  FROM (SELECT *, lead(t) OVER (PARTITION BY group_id ORDER BY t, seq) AS nt FROM sr)
  WHERE nt IS NULL OR nt <> t
)
"""

_SIGNAL = f"""
vtags AS (SELECT DISTINCT tag_uuid FROM value_config),
signal AS (
  SELECT u.id, u.seq, u.t, TRY_CAST(trim(u.v) AS DOUBLE) AS x
  FROM usable u JOIN vtags ON u.id = vtags.tag_uuid
  WHERE regexp_full_match(trim(u.v), '{_NUMBER}') AND isfinite(TRY_CAST(trim(u.v) AS DOUBLE))
)
"""

_VALUE_ROWS = f"""
vcs AS (
  SELECT id AS value_config_id, state_config_id AS group_id, tag_uuid, aggregation, slot FROM value_config
  WHERE aggregation IN ('mean', 'min', 'max') AND state_config_id IN (SELECT group_id FROM grp)
),
num AS (
  SELECT seq, id, t, TRY_CAST(trim(v) AS DOUBLE) AS x FROM usable
  WHERE regexp_full_match(trim(v), '{_NUMBER}') AND isfinite(TRY_CAST(trim(v) AS DOUBLE))
),
pts AS (
  SELECT c.value_config_id, c.group_id, c.aggregation, n.t, n.seq, 1 AS kind, n.x
  FROM num n JOIN vcs c ON n.id = c.tag_uuid
  UNION ALL
  SELECT c.value_config_id, c.group_id, c.aggregation, s.t, s.seq, 0 AS kind, NULL AS x
  FROM sr s JOIN vcs c ON s.group_id = c.group_id
),
w1 AS (
  SELECT *,
    max(CASE WHEN kind = 0 THEN t END) OVER prev AS es,
    last_value(x IGNORE NULLS) OVER prev AS held,
    t - lag(t) OVER (PARTITION BY value_config_id ORDER BY t, seq, kind) AS dt,
    coalesce(sum(CASE WHEN kind = 0 THEN 1 ELSE 0 END) OVER prev, 0) AS epoch
  FROM pts
  WINDOW prev AS (PARTITION BY value_config_id ORDER BY t, seq, kind ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
run AS (
  SELECT *,
    sum(held * dt) OVER w2 AS sw, sum(dt) OVER w2 AS sd, count(*) OVER w2 AS n,
    min(held) OVER w2 AS mn, max(held) OVER w2 AS mx
  FROM w1 WHERE held IS NOT NULL
  WINDOW w2 AS (PARTITION BY value_config_id, epoch ORDER BY t, seq, kind ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
vrows AS (
  SELECT value_config_id, group_id, es,
    coalesce(CAST(group_id AS VARCHAR) || '_' || CAST(es AS VARCHAR), 'Unknown') AS events_id,
    CASE aggregation WHEN 'min' THEN mn WHEN 'max' THEN mx ELSE CASE WHEN sd = 0 THEN NULL ELSE sw / sd END END
      AS value_result,
    t AS last_updated, CAST(n AS INTEGER) AS value_count, kind = 0 AS is_final, seq AS reading_seq,
    mn, mx, CASE WHEN sd = 0 THEN NULL ELSE sw / sd END AS mean_value
  FROM run
)
"""

_PERIOD = "1772323200000"
_END = "1773187200000"

# Queries ------------------------------------------------------------------------

DETECT_EVENTS_SQL = f"WITH {_USABLE} SELECT * FROM events"

EVENT_CHANGELOG_SQL = f"""
WITH {_USABLE},
p AS (SELECT *, lag(v) OVER w AS pv, lag(t) OVER w AS pt FROM sr WINDOW w AS (PARTITION BY group_id ORDER BY t, seq))
SELECT group_id AS state_config_id, v AS event_name, t AS ts_start, NULL::BIGINT AS ts_end, 'open' AS change,
       seq AS reading_seq FROM p
UNION ALL
SELECT group_id, pv, pt, t, 'close', seq FROM p WHERE pt IS NOT NULL
"""

EVENT_VALUE_RESULTS_SQL = f"""
WITH {_USABLE}, {_VALUE_ROWS}
SELECT value_config_id, events_id, value_result, last_updated, value_count, is_final, reading_seq FROM vrows
"""

EVENT_FINAL_AGGREGATES_SQL = f"""
WITH {_USABLE}, {_VALUE_ROWS},
fin AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY value_config_id, events_id ORDER BY last_updated DESC, reading_seq DESC) AS r
    FROM vrows WHERE is_final AND events_id <> 'Unknown') WHERE r = 1
)
SELECT e.state_config_id, f.events_id, e.event_name, e.ts_start, e.ts_end, f.value_config_id, f.value_result,
       f.value_count
FROM fin f JOIN events e ON f.group_id = e.state_config_id AND f.es = e.ts_start
WHERE e.ts_end IS NOT NULL
"""

LATEST_VALUE_PER_EVENT_SQL = f"""
WITH {_USABLE}, {_VALUE_ROWS}
SELECT value_config_id, events_id, value_result, value_count, last_updated, is_final FROM (
  SELECT *, row_number() OVER (PARTITION BY value_config_id, events_id
                               ORDER BY last_updated DESC, is_final DESC, reading_seq DESC) AS r
  FROM vrows) WHERE r = 1
"""

EVENTS_MERGE_HISTORY_SQL = f"""
WITH {_USABLE},
stored AS (
  SELECT state_config_id, event_name, ts_start, ts_end FROM (
    SELECT *, row_number() OVER (PARTITION BY state_config_id, ts_start ORDER BY id DESC) AS r FROM event_store)
  WHERE r = 1
)
SELECT * FROM events
UNION ALL
SELECT s.* FROM stored s ANTI JOIN events e ON s.state_config_id = e.state_config_id AND s.ts_start = e.ts_start
"""

TAG_CATALOG_SQL = """
SELECT id AS group_id, tag_uuid, 'event_type' AS category, method, config, NULL::INTEGER AS slot,
       NULL::BIGINT AS value_config_id FROM state_config
UNION
SELECT state_config_id, tag_uuid, 'value_type', aggregation, config, slot, id FROM value_config
"""

SAMPLE_DURATIONS_SQL = f"""
WITH {_USABLE}, {_SIGNAL}
SELECT id, seq, t, dt_ms FROM (
  SELECT id, seq, t, t - lag(t) OVER (PARTITION BY id ORDER BY t, seq) AS dt_ms FROM signal)
WHERE dt_ms IS NOT NULL
"""

HOURLY_TIME_WEIGHTED_MEAN_SQL = f"""
WITH {_USABLE}, {_SIGNAL},
seg AS (
  SELECT id, x, greatest(t, {_PERIOD}) AS lo,
         least(coalesce(lead(t) OVER (PARTITION BY id ORDER BY t, seq), {_END}), {_END}) AS hi
  FROM signal
),
hours AS (SELECT {_PERIOD} + 3600000 * i AS h FROM range(240) r(i)),
pieces AS (
  SELECT id, h, x, least(hi, h + 3600000) - greatest(lo, h) AS piece
  FROM seg JOIN hours ON hours.h < seg.hi AND hours.h + 3600000 > seg.lo
  WHERE hi > lo
)
SELECT id, make_timestamp(h * 1000) AS hour, sum(piece) AS covered_ms, sum(x * piece) / sum(piece) AS tw_mean
FROM pieces GROUP BY id, h HAVING sum(piece) > 0
"""

DAILY_MIN_MAX_PER_TAG_SQL = f"""
WITH {_USABLE}, {_SIGNAL}
SELECT id, CAST(make_timestamp(t * 1000) AS DATE) AS day, count(*) AS readings, min(x) AS min_value,
       max(x) AS max_value
FROM signal WHERE t >= {_PERIOD} AND t < {_END} GROUP BY ALL
"""

VALUE_AT_EVENT_START_SQL = f"""
WITH {_USABLE}, {_SIGNAL},
vcs AS (
  SELECT id AS value_config_id, state_config_id AS group_id, tag_uuid FROM value_config
  WHERE aggregation IN ('mean', 'min', 'max') AND state_config_id IN (SELECT group_id FROM grp)
),
probes AS (
  SELECT e.state_config_id, e.ts_start, c.value_config_id, c.tag_uuid
  FROM events e JOIN vcs c ON e.state_config_id = c.group_id
),
cand AS (
  SELECT p.state_config_id, p.ts_start, p.value_config_id, s.x, s.t,
         row_number() OVER (PARTITION BY p.value_config_id, p.ts_start ORDER BY s.t DESC, s.seq DESC) AS r
  FROM probes p LEFT JOIN signal s ON s.id = p.tag_uuid AND s.t <= p.ts_start
)
SELECT state_config_id, ts_start, value_config_id, x AS value, t AS value_t FROM cand WHERE r = 1
"""

STATE_TIME_PER_DAY_SQL = f"""
WITH {_USABLE},
clip AS (
  SELECT state_config_id, event_name, greatest(ts_start, {_PERIOD}) AS lo,
         least(coalesce(ts_end, {_END}), {_END}) AS hi FROM events
),
days AS (SELECT {_PERIOD} + 86400000 * i AS d FROM range(10) r(i)),
pieces AS (
  SELECT state_config_id, event_name, d, least(hi, d + 86400000) - greatest(lo, d) AS piece
  FROM clip JOIN days ON days.d < clip.hi AND days.d + 86400000 > clip.lo WHERE hi > lo
)
SELECT state_config_id, CAST(make_timestamp(d * 1000) AS DATE) AS day, event_name, sum(piece) AS duration_ms
FROM pieces GROUP BY ALL HAVING sum(piece) > 0
"""

STATE_TRANSITION_COUNTS_SQL = f"""
WITH {_USABLE},
tr AS (
  SELECT state_config_id, event_name AS from_name,
         lead(event_name) OVER (PARTITION BY state_config_id ORDER BY ts_start) AS to_name FROM events
)
SELECT state_config_id, from_name, to_name, count(*) AS transitions FROM tr WHERE to_name IS NOT NULL GROUP BY ALL
"""

LABEL_RUNS_SQL = f"""
WITH {_USABLE},
flag AS (
  SELECT *, CASE WHEN lag(event_name) OVER w IS NULL OR lag(event_name) OVER w <> event_name THEN 1 ELSE 0 END AS nw
  FROM events WINDOW w AS (PARTITION BY state_config_id ORDER BY ts_start)
),
runs AS (SELECT *, sum(nw) OVER (PARTITION BY state_config_id ORDER BY ts_start) AS run FROM flag)
SELECT state_config_id, any_value(event_name) AS event_name, min(ts_start) AS run_start,
       arg_max(ts_end, ts_start) AS run_end, count(*) AS events
FROM runs GROUP BY state_config_id, run
"""

LONGEST_STOPS_TOP_K_SQL = f"""
WITH {_USABLE}
SELECT CAST(row_number() OVER (ORDER BY ts_end - ts_start DESC, state_config_id, ts_start) AS INTEGER) AS rank,
       state_config_id, event_name, ts_start, ts_end, ts_end - ts_start AS duration_ms
FROM events
WHERE event_name IN ('Stopped', 'Fault') AND ts_end IS NOT NULL AND ts_start >= {_PERIOD} AND ts_end <= {_END}
ORDER BY rank LIMIT 10
"""

OPEN_EVENTS_NOW_SQL = f"""
WITH {_USABLE}
SELECT state_config_id, event_name, ts_start, {_END} - ts_start AS open_ms FROM events WHERE ts_end IS NULL
"""

SHORT_EVENT_CHATTER_SQL = f"""
WITH {_USABLE}
SELECT state_config_id, count(*) AS events, count(*) FILTER (WHERE ts_end - ts_start < 10000) AS short_events,
       count(*) FILTER (WHERE ts_end - ts_start < 10000) / count(*) AS short_share
FROM events WHERE ts_end IS NOT NULL AND ts_start >= {_PERIOD} AND ts_start < {_END} GROUP BY state_config_id
"""

CASCADE_PRUNE_SQL = """
SELECT 'value_config' AS table_name, id AS row_id, state_config_id FROM value_config
WHERE state_config_id IS NULL OR state_config_id NOT IN (SELECT id FROM state_config WHERE id IS NOT NULL)
UNION ALL
SELECT 'event_store', id, state_config_id FROM event_store
WHERE state_config_id IS NULL OR state_config_id NOT IN (SELECT id FROM state_config WHERE id IS NOT NULL)
"""

DUPLICATE_READINGS_SQL = """
SELECT id, t, v, count(*) AS copies, count(DISTINCT seq) AS distinct_seqs, min(seq) AS first_seq,
       max(seq) AS last_seq
FROM measurements GROUP BY id, t, v HAVING count(*) > 1
"""

LATE_READINGS_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) * FROM measurements WHERE regexp_full_match(t, '[0-9]+')),
h AS (
  SELECT seq, shard, id, TRY_CAST(t AS BIGINT) AS t,
         max(TRY_CAST(t AS BIGINT)) OVER (PARTITION BY shard ORDER BY seq
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM d
)
SELECT seq, shard, id, t, high - t AS lateness_ms FROM h WHERE t < high - 2000
"""

READING_RATE_PER_HOUR_SQL = f"""
WITH d AS (
  SELECT DISTINCT ON (seq) id, q, TRY_CAST(t AS BIGINT) AS t FROM measurements
  WHERE regexp_full_match(t, '[0-9]+')
)
SELECT id, make_timestamp((t - t % 3600000) * 1000) AS hour, count(*) FILTER (WHERE q) AS good,
       count(*) FILTER (WHERE NOT q) AS bad, count(*) FILTER (WHERE q IS NULL) AS unknown
FROM d WHERE t >= {_PERIOD} AND t < {_END} GROUP BY ALL
"""

STALE_TAGS_SQL = f"""
WITH tags AS (SELECT tag_uuid FROM state_config UNION SELECT tag_uuid FROM value_config),
last AS (
  SELECT id, max(TRY_CAST(t AS BIGINT)) AS last_t FROM measurements
  WHERE q AND regexp_full_match(t, '[0-9]+') GROUP BY id
)
SELECT tag_uuid, last_t, {_END} - last_t AS silent_ms, last_t IS NULL OR {_END} - last_t > 3600000 AS stale
FROM tags LEFT JOIN last ON last.id = tags.tag_uuid
"""

DATA_GAPS_SQL = f"""
WITH tags AS (SELECT tag_uuid FROM state_config UNION SELECT tag_uuid FROM value_config),
ts AS (
  SELECT DISTINCT id AS tag_uuid, TRY_CAST(t AS BIGINT) AS t FROM measurements
  WHERE q AND regexp_full_match(t, '[0-9]+') AND id IN (SELECT tag_uuid FROM tags)
),
g AS (SELECT tag_uuid, t AS gap_start, lead(t) OVER (PARTITION BY tag_uuid ORDER BY t) AS gap_end FROM ts
      WHERE t >= {_PERIOD} AND t < {_END})
SELECT tag_uuid, gap_start, gap_end, gap_end - gap_start AS gap_ms FROM g WHERE gap_end - gap_start > 600000
"""

UNCONFIGURED_TAGS_SQL = """
WITH tags AS (SELECT tag_uuid FROM state_config UNION SELECT tag_uuid FROM value_config),
c AS (
  SELECT id, count(*) AS rows FROM measurements
  WHERE id IS NULL OR id NOT IN (SELECT tag_uuid FROM tags) GROUP BY id
)
SELECT c.id, c.rows, (SELECT min(tag_uuid) FROM tags WHERE lower(trim(tags.tag_uuid)) = lower(trim(c.id)))
       AS near_match
FROM c
"""

LATENESS_BY_TAG_SQL = """
WITH d AS (
  SELECT DISTINCT ON (seq) id, (epoch_us(arrival) // 1000) - TRY_CAST(t AS BIGINT) AS delay FROM measurements
  WHERE regexp_full_match(t, '[0-9]+')
)
SELECT id, count(*) AS readings, quantile_disc(delay, 0.5) AS p50_ms, quantile_disc(delay, 0.99) AS p99_ms,
       max(delay) AS max_ms, count(*) FILTER (WHERE delay > 2000) AS late_2s, count(*) FILTER (WHERE delay < 0) AS early
FROM d GROUP BY id
"""

CLOCK_AHEAD_READINGS_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) * FROM measurements WHERE regexp_full_match(t, '[0-9]+'))
SELECT seq, id, TRY_CAST(t AS BIGINT) AS t, arrival, TRY_CAST(t AS BIGINT) - epoch_us(arrival) // 1000 AS ahead_ms
FROM d WHERE TRY_CAST(t AS BIGINT) - epoch_us(arrival) // 1000 > 1000
"""

REANCHOR_LAST_VALUES_SQL = f"""
WITH {_USABLE},
vcs AS (
  SELECT id AS value_config_id, tag_uuid FROM value_config
  WHERE aggregation IN ('mean', 'min', 'max') AND state_config_id IN (SELECT group_id FROM grp)
),
num AS (
  SELECT seq, id, t, TRY_CAST(trim(v) AS DOUBLE) AS x FROM usable
  WHERE regexp_full_match(trim(v), '{_NUMBER}') AND isfinite(TRY_CAST(trim(v) AS DOUBLE))
),
per AS (
  SELECT c.value_config_id, arg_max(n.x, (n.t, n.seq)) FILTER (WHERE n.t <= {_END}) AS x,
         max(n.t) FILTER (WHERE n.t <= {_END}) AS held_since, max(n.t) AS max_t
  FROM num n JOIN vcs c ON n.id = c.tag_uuid GROUP BY c.value_config_id
)
SELECT value_config_id, CASE WHEN max_t <= {_END} THEN x END AS held_value, held_since,
       CASE WHEN max_t <= {_END} THEN {_END} END AS anchored_at
FROM per WHERE held_since IS NOT NULL
"""


_CLIP = f"""
clip AS (
  SELECT state_config_id, event_name, ts_start, ts_end, greatest(ts_start, {_PERIOD}) AS lo,
         least(coalesce(ts_end, {_END}), {_END}) AS hi FROM events
)
"""

STATE_SHARE_PER_GROUP_SQL = f"""
WITH {_USABLE}, {_CLIP},
per AS (SELECT state_config_id, event_name, sum(hi - lo) AS duration_ms FROM clip WHERE hi > lo GROUP BY ALL)
SELECT state_config_id, event_name, duration_ms,
       duration_ms / sum(duration_ms) OVER (PARTITION BY state_config_id) AS share FROM per
"""

MEAN_TIME_BETWEEN_FAULTS_SQL = f"""
WITH {_USABLE}, {_CLIP}
SELECT state_config_id, sum(CASE WHEN event_name = 'Running' THEN hi - lo ELSE 0 END) AS running_ms,
       count(*) FILTER (WHERE event_name = 'Fault' AND ts_start >= {_PERIOD} AND ts_start < {_END}) AS faults,
       CASE WHEN count(*) FILTER (WHERE event_name = 'Fault' AND ts_start >= {_PERIOD} AND ts_start < {_END}) > 0
            THEN sum(CASE WHEN event_name = 'Running' THEN hi - lo ELSE 0 END)
                 / count(*) FILTER (WHERE event_name = 'Fault' AND ts_start >= {_PERIOD} AND ts_start < {_END})
       END AS mtbf_ms
FROM clip WHERE hi > lo GROUP BY state_config_id
"""

MACHINES_IN_STATE_PER_MINUTE_SQL = f"""
WITH {_USABLE},
minutes AS (SELECT {_PERIOD} + 60000 * i AS m FROM range(14400) r(i))
SELECT make_timestamp(m * 1000) AS minute, event_name, count(*) AS machines
FROM events JOIN minutes ON events.ts_start <= minutes.m AND (events.ts_end IS NULL OR minutes.m < events.ts_end)
GROUP BY ALL
"""

DOWNTIME_PER_DAY_SQL = f"""
WITH {_USABLE}, {_CLIP},
machines AS (SELECT DISTINCT state_config_id FROM clip WHERE hi > lo),
days AS (SELECT {_PERIOD} + 86400000 * i AS d FROM range(10) r(i)),
down AS (
  SELECT state_config_id, d, sum(least(hi, d + 86400000) - greatest(lo, d)) AS ms
  FROM clip JOIN days ON days.d < clip.hi AND days.d + 86400000 > clip.lo
  WHERE hi > lo AND event_name IN ('Stopped', 'Fault') GROUP BY ALL
)
SELECT m.state_config_id, CAST(make_timestamp(days.d * 1000) AS DATE) AS day, coalesce(down.ms, 0) AS downtime_ms
FROM machines m CROSS JOIN days LEFT JOIN down ON down.state_config_id = m.state_config_id AND down.d = days.d
"""

EVENT_DURATION_HISTOGRAM_SQL = f"""
WITH {_USABLE}
SELECT event_name,
       CASE WHEN ts_end - ts_start < 1000 THEN '<1s' WHEN ts_end - ts_start < 60000 THEN '1s-1m'
            WHEN ts_end - ts_start < 600000 THEN '1m-10m' WHEN ts_end - ts_start < 3600000 THEN '10m-1h'
            ELSE '>=1h' END AS bucket,
       count(*) AS events
FROM events WHERE ts_end IS NOT NULL AND ts_start >= {_PERIOD} AND ts_start < {_END} GROUP BY ALL
"""

FLEET_STATE_AT_INSTANT_SQL = f"""
WITH {_USABLE}
SELECT state_config_id, event_name, ts_start, 1772755200000 - ts_start AS age_ms FROM events
WHERE ts_start <= 1772755200000 AND (ts_end IS NULL OR ts_end > 1772755200000)
"""

RESAMPLED_VALUES_PER_MINUTE_SQL = f"""
WITH {_USABLE}, {_SIGNAL},
minutes AS (SELECT {_PERIOD} + 60000 * i AS m FROM range(14400) r(i)),
seg AS (SELECT id, t, x, coalesce(lead(t) OVER (PARTITION BY id ORDER BY t, seq), 9e18::BIGINT) AS nt FROM signal)
SELECT id, make_timestamp(m * 1000) AS minute, x AS value, m - t AS age_ms
FROM seg JOIN minutes ON minutes.m >= seg.t AND minutes.m < seg.nt
"""

VALUE_TRAILING_HOUR_MEAN_SQL = f"""
WITH {_USABLE}, {_SIGNAL},
seg AS (SELECT id, t, x, lead(t) OVER (PARTITION BY id ORDER BY t, seq) AS nt FROM signal),
r AS (SELECT id, seq, t FROM signal),
parts AS (
  SELECT r.id, r.seq, r.t, least(seg.nt, r.t) - greatest(seg.t, r.t - 3600000) AS len, seg.x
  FROM r JOIN seg ON seg.id = r.id AND seg.t < r.t AND seg.nt > r.t - 3600000
)
SELECT r.id, r.seq, r.t, coalesce(sum(len) FILTER (WHERE len > 0), 0) AS covered_ms,
       sum(len * x) FILTER (WHERE len > 0) / nullif(sum(len) FILTER (WHERE len > 0), 0) AS tw_mean_1h
FROM r LEFT JOIN parts p ON p.id = r.id AND p.seq = r.seq GROUP BY r.id, r.seq, r.t
"""

VALUE_MEAN_BY_STATE_SQL = f"""
WITH {_USABLE}, {_SIGNAL},
vcs AS (
  SELECT id AS value_config_id, state_config_id AS group_id, tag_uuid FROM value_config
  WHERE aggregation IN ('mean', 'min', 'max') AND state_config_id IN (SELECT group_id FROM grp)
),
seg AS (
  SELECT id, x, t AS lo, coalesce(lead(t) OVER (PARTITION BY id ORDER BY t, seq), {_END}) AS hi FROM signal
),
ev AS (
  SELECT state_config_id, event_name, greatest(ts_start, {_PERIOD}) AS lo,
         least(coalesce(ts_end, {_END}), {_END}) AS hi FROM events
),
parts AS (
  SELECT c.value_config_id, ev.event_name, seg.x,
         least(seg.hi, ev.hi, {_END}) - greatest(seg.lo, ev.lo, {_PERIOD}) AS len
  FROM vcs c JOIN seg ON seg.id = c.tag_uuid JOIN ev ON ev.state_config_id = c.group_id
  WHERE seg.lo < ev.hi AND seg.hi > ev.lo
)
SELECT value_config_id, event_name, sum(len) AS covered_ms, sum(len * x) / sum(len) AS tw_mean
FROM parts WHERE len > 0 GROUP BY ALL
"""

TAG_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT ON (seq) * FROM measurements),
raw AS (SELECT id, count(*) AS rows, count(*) - count(DISTINCT seq) AS replayed FROM measurements GROUP BY id),
per AS (
  SELECT id,
    count(*) FILTER (WHERE q IS NOT TRUE) AS bad_quality,
    count(*) FILTER (WHERE t IS NULL OR NOT regexp_full_match(t, '[0-9]+')) AS bad_time,
    count(*) FILTER (WHERE v IS NULL OR NOT regexp_full_match(trim(v), '{_NUMBER}')
                     OR NOT isfinite(TRY_CAST(trim(v) AS DOUBLE))) AS non_numeric
  FROM d GROUP BY id
),
rep AS (SELECT id, sum(c - 1) AS repeats FROM (SELECT id, t, v, count(*) AS c FROM d GROUP BY id, t, v) GROUP BY id)
SELECT raw.id, raw.rows, raw.replayed, per.bad_quality, per.bad_time, per.non_numeric, rep.repeats
FROM raw JOIN per ON raw.id IS NOT DISTINCT FROM per.id JOIN rep ON raw.id IS NOT DISTINCT FROM rep.id
"""

CONFIG_COVERAGE_SQL = """
WITH gt AS (
  SELECT id AS state_config_id, tag_uuid FROM state_config
  UNION
  SELECT v.state_config_id, v.tag_uuid FROM value_config v WHERE v.state_config_id IN (SELECT id FROM state_config)
),
rep AS (SELECT DISTINCT id FROM measurements WHERE q AND regexp_full_match(t, '[0-9]+'))
SELECT gt.state_config_id, count(*) AS tags, count(rep.id) AS reporting, count(*) - count(rep.id) AS silent,
       bool_or(rep.id IS NOT NULL AND gt.tag_uuid = s.tag_uuid) AS state_reporting
FROM gt LEFT JOIN rep ON rep.id = gt.tag_uuid JOIN state_config s ON s.id = gt.state_config_id
GROUP BY gt.state_config_id
"""

EVENT_MIN_MAX_SQL = f"""
WITH {_USABLE}, {_VALUE_ROWS},
fin AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY value_config_id, events_id ORDER BY last_updated DESC, reading_seq DESC) AS r
    FROM vrows WHERE is_final AND events_id <> 'Unknown') WHERE r = 1
)
SELECT f.value_config_id, f.events_id, f.mn AS min_value, f.mx AS max_value, f.mean_value, f.value_count
FROM fin f JOIN events e ON f.group_id = e.state_config_id AND f.es = e.ts_start WHERE e.ts_end IS NOT NULL
"""

NEXT_STATE_PREDICTION_SQL = f"""
WITH {_USABLE},
tr AS (
  SELECT state_config_id, event_name AS from_name,
         lead(event_name) OVER (PARTITION BY state_config_id ORDER BY ts_start) AS to_name FROM events
),
c AS (SELECT state_config_id, from_name, to_name, count(*) AS n FROM tr WHERE to_name IS NOT NULL GROUP BY ALL),
r AS (
  SELECT *, sum(n) OVER (PARTITION BY state_config_id, from_name) AS support,
         row_number() OVER (PARTITION BY state_config_id, from_name ORDER BY n DESC, to_name) AS k FROM c
)
SELECT state_config_id, from_name, to_name AS next_name, n / support AS probability, support FROM r WHERE k = 1
"""

_DECODE = """
pd AS (
  SELECT *, CASE WHEN json_valid(data) THEN data END AS jd FROM (SELECT DISTINCT ON (seq) * FROM payloads)
),
po AS (SELECT *, CASE WHEN json_type(jd) = 'OBJECT' THEN jd END AS obj FROM pd),
dec AS (
  SELECT *,
    coalesce(json_type(obj, '$.id') = 'VARCHAR'
      AND (json_type(obj, '$.t') IN ('UBIGINT', 'BIGINT')
           OR (json_type(obj, '$.t') = 'VARCHAR' AND regexp_full_match(json_extract_string(obj, '$.t'), '[0-9]+'))),
      false) AS decodable,
    json_type(obj, '$.q') AS q_type,
    json_type(obj, '$.v') AS v_type
  FROM po
)
"""

PAYLOAD_SHAPE_REPORT_SQL = f"""
WITH {_DECODE}
SELECT CAST(arrival AT TIME ZONE 'UTC' AS DATE) AS day,
  CASE WHEN NOT decodable THEN 'undecodable'
       WHEN q_type IS NULL OR q_type = 'NULL' THEN 'quality_missing'
       WHEN q_type <> 'BOOLEAN' THEN 'quality_not_boolean'
       WHEN v_type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'value_number'
       WHEN v_type = 'VARCHAR' THEN 'value_text'
       ELSE 'value_null' END AS shape,
  count(*) AS records
FROM dec GROUP BY ALL
"""

READING_REJECTS_SQL = f"""
WITH {_DECODE},
m AS (SELECT DISTINCT ON (seq) * FROM measurements),
vt AS (SELECT DISTINCT tag_uuid FROM value_config),
st AS (SELECT DISTINCT tag_uuid FROM state_config),
r AS (
  SELECT m.seq, m.v,
    CASE WHEN m.t IS NULL OR NOT regexp_full_match(m.t, '[0-9]+') THEN 'bad_time'
         WHEN m.q AND m.id IN (SELECT tag_uuid FROM vt)
              AND (m.v IS NULL OR NOT regexp_full_match(trim(m.v), '{_NUMBER}')
                   OR NOT isfinite(TRY_CAST(trim(m.v) AS DOUBLE))) THEN 'bad_value'
         WHEN m.q AND m.id IN (SELECT tag_uuid FROM st) AND m.v IS NULL THEN 'null_label'
    END AS reason
  FROM m
)
SELECT 'payloads' AS source, seq, 'undecodable' AS reason, data AS raw FROM dec WHERE NOT decodable
UNION ALL
SELECT 'measurements', seq, reason, v FROM r WHERE reason IS NOT NULL
"""

_FINAL = f"""
{_USABLE}, {_VALUE_ROWS},
fin AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY value_config_id, events_id ORDER BY last_updated DESC, reading_seq DESC) AS r
    FROM vrows WHERE is_final AND events_id <> 'Unknown') WHERE r = 1
),
finals AS (
  SELECT e.state_config_id, f.events_id, e.event_name, e.ts_start, e.ts_end, f.value_config_id, f.value_result
  FROM fin f JOIN events e ON f.group_id = e.state_config_id AND f.es = e.ts_start WHERE e.ts_end IS NOT NULL
)
"""

EVENT_OVER_EVENT_CHANGE_SQL = f"""
WITH {_FINAL}
SELECT value_config_id, events_id, event_name, value_result,
       lag(events_id) OVER w AS prev_events_id, lag(value_result) OVER w AS prev_result,
       value_result - lag(value_result) OVER w AS change
FROM finals WINDOW w AS (PARTITION BY value_config_id, event_name ORDER BY ts_start)
"""

EVENT_VALUE_PIVOT_SQL = f"""
WITH {_FINAL},
chosen AS (SELECT group_id, slot, min(value_config_id) AS value_config_id FROM vcs WHERE slot BETWEEN 0 AND 9 GROUP BY ALL),
per_slot AS (
  SELECT f.state_config_id, f.ts_start, c.slot, f.value_result
  FROM finals f JOIN chosen c ON c.group_id = f.state_config_id AND c.value_config_id = f.value_config_id
)
SELECT e.state_config_id, e.event_name, e.ts_start, e.ts_end,
       max(CASE WHEN p.slot = 0 THEN p.value_result END) AS slot_0,\n       max(CASE WHEN p.slot = 1 THEN p.value_result END) AS slot_1,\n       max(CASE WHEN p.slot = 2 THEN p.value_result END) AS slot_2,\n       max(CASE WHEN p.slot = 3 THEN p.value_result END) AS slot_3,\n       max(CASE WHEN p.slot = 4 THEN p.value_result END) AS slot_4,\n       max(CASE WHEN p.slot = 5 THEN p.value_result END) AS slot_5,\n       max(CASE WHEN p.slot = 6 THEN p.value_result END) AS slot_6,\n       max(CASE WHEN p.slot = 7 THEN p.value_result END) AS slot_7,\n       max(CASE WHEN p.slot = 8 THEN p.value_result END) AS slot_8,\n       max(CASE WHEN p.slot = 9 THEN p.value_result END) AS slot_9
FROM events e LEFT JOIN per_slot p ON p.state_config_id = e.state_config_id AND p.ts_start = e.ts_start
WHERE e.ts_end IS NOT NULL
GROUP BY e.state_config_id, e.event_name, e.ts_start, e.ts_end
"""

LATE_READINGS_PER_SHARD_SQL = f"""
WITH late AS ({LATE_READINGS_SQL})
SELECT shard, count(*) AS late_readings, max(lateness_ms) AS max_lateness_ms FROM late GROUP BY shard
"""

REJECT_COUNTS_SQL = f"""
WITH rej AS ({READING_REJECTS_SQL})
SELECT source, reason, count(*) AS rejects FROM rej GROUP BY source, reason
"""

LATE_EVENT_REPAIR_SQL = f"""
WITH {_USABLE}, late AS ({LATE_READINGS_SQL}),
seen AS (
  SELECT min(seq) AS seq, id, v, TRY_CAST(t AS BIGINT) AS t FROM rec
  WHERE seq NOT IN (SELECT seq FROM late) GROUP BY id, rec.t, v
),
live AS (
  SELECT group_id, v, t, nt FROM (
    SELECT g.group_id, s.v, s.t, lead(s.t) OVER (PARTITION BY g.group_id ORDER BY s.t, s.seq) AS nt
    FROM seen s JOIN grp g ON s.id = g.tag_uuid WHERE s.v IS NOT NULL
  ) WHERE nt IS NULL OR nt <> t
)
SELECT e.state_config_id, e.ts_start, CASE WHEN l.t IS NULL THEN 'insert' ELSE 'update' END AS change,
  e.event_name, e.ts_end, l.v AS live_event_name, l.nt AS live_ts_end
FROM events e LEFT JOIN live l ON l.group_id = e.state_config_id AND l.t = e.ts_start
WHERE l.t IS NULL OR l.v <> e.event_name OR l.nt IS DISTINCT FROM e.ts_end
"""

ORACLES = {
    "detect_events": DETECT_EVENTS_SQL,
    "late_event_repair": LATE_EVENT_REPAIR_SQL,
    "event_changelog": EVENT_CHANGELOG_SQL,
    "event_value_results": EVENT_VALUE_RESULTS_SQL,
    "event_final_aggregates": EVENT_FINAL_AGGREGATES_SQL,
    "latest_value_per_event": LATEST_VALUE_PER_EVENT_SQL,
    "events_merge_history": EVENTS_MERGE_HISTORY_SQL,
    "tag_catalog": TAG_CATALOG_SQL,
    "sample_durations": SAMPLE_DURATIONS_SQL,
    "hourly_time_weighted_mean": HOURLY_TIME_WEIGHTED_MEAN_SQL,
    "daily_min_max_per_tag": DAILY_MIN_MAX_PER_TAG_SQL,
    "value_at_event_start": VALUE_AT_EVENT_START_SQL,
    "state_time_per_day": STATE_TIME_PER_DAY_SQL,
    "state_transition_counts": STATE_TRANSITION_COUNTS_SQL,
    "label_runs": LABEL_RUNS_SQL,
    "longest_stops_top_k": LONGEST_STOPS_TOP_K_SQL,
    "open_events_now": OPEN_EVENTS_NOW_SQL,
    "short_event_chatter": SHORT_EVENT_CHATTER_SQL,
    "cascade_prune": CASCADE_PRUNE_SQL,
    "duplicate_readings": DUPLICATE_READINGS_SQL,
    "late_readings": LATE_READINGS_SQL,
    "reading_rate_per_hour": READING_RATE_PER_HOUR_SQL,
    "stale_tags": STALE_TAGS_SQL,
    "data_gaps": DATA_GAPS_SQL,
    "unconfigured_tags": UNCONFIGURED_TAGS_SQL,
    "lateness_by_tag": LATENESS_BY_TAG_SQL,
    "clock_ahead_readings": CLOCK_AHEAD_READINGS_SQL,
    "reanchor_last_values": REANCHOR_LAST_VALUES_SQL,
    "state_share_per_group": STATE_SHARE_PER_GROUP_SQL,
    "mean_time_between_faults": MEAN_TIME_BETWEEN_FAULTS_SQL,
    "machines_in_state_per_minute": MACHINES_IN_STATE_PER_MINUTE_SQL,
    "downtime_per_day": DOWNTIME_PER_DAY_SQL,
    "event_duration_histogram": EVENT_DURATION_HISTOGRAM_SQL,
    "fleet_state_at_instant": FLEET_STATE_AT_INSTANT_SQL,
    "resampled_values_per_minute": RESAMPLED_VALUES_PER_MINUTE_SQL,
    "value_trailing_hour_mean": VALUE_TRAILING_HOUR_MEAN_SQL,
    "value_mean_by_state": VALUE_MEAN_BY_STATE_SQL,
    "tag_quality_report": TAG_QUALITY_REPORT_SQL,
    "config_coverage": CONFIG_COVERAGE_SQL,
    "event_min_max": EVENT_MIN_MAX_SQL,
    "next_state_prediction": NEXT_STATE_PREDICTION_SQL,
    "payload_shape_report": PAYLOAD_SHAPE_REPORT_SQL,
    "reading_rejects": READING_REJECTS_SQL,
    "event_over_event_change": EVENT_OVER_EVENT_CHANGE_SQL,
    "event_value_pivot": EVENT_VALUE_PIVOT_SQL,
    "late_readings_per_shard": LATE_READINGS_PER_SHARD_SQL,
    "reject_counts": REJECT_COUNTS_SQL,
}
