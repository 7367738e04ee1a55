"""Reference SQL (DuckDB dialect) stating what the exact report jobs return.

Each constant runs over views named after the raw tables (``incident_log``,
``route_requests``, ...) and is what the tests compare the Spark jobs with.
"""

# Rows equal in every column count once.
DEDUP = "deduped AS (SELECT DISTINCT * FROM incident_log)"

# The processed table: strict start-time parsing, calendar fields, impact rule.
PREPARED = DEDUP + """,
parsed AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(start_time, '%Y-%m-%d %H:%M:%S') END AS start_time)
  FROM deduped),
prepared AS (
  SELECT *, CAST(hour(start_time) AS INTEGER) AS hour, dayname(start_time) AS day_name,
         monthname(start_time) AS month,
         CAST((CASE WHEN lower(event_cause) LIKE '%rally%' THEN 5
                    WHEN lower(event_cause) LIKE '%festival%' THEN 4
                    WHEN lower(event_cause) LIKE '%vip%' THEN 3
                    WHEN lower(event_cause) LIKE '%construction%' THEN 2 ELSE 0 END)
              + (CASE WHEN lower(CAST(requires_road_closure AS VARCHAR)) LIKE '%yes%' THEN 5 ELSE 0 END)
              AS INTEGER) AS impact_score
  FROM parsed),
processed AS (
  SELECT *, CASE WHEN impact_score <= 2 THEN 'Low' WHEN impact_score <= 5 THEN 'Moderate'
                 WHEN impact_score <= 8 THEN 'High' ELSE 'Critical' END AS impact_category
  FROM prepared)"""


def _pct(expr: str) -> str:
    return f"round_even(100.0 * avg(CAST({expr} AS INTEGER)), 2)"


NULL_PROFILE = f"""WITH {DEDUP}
SELECT column_name, CAST(null_count AS BIGINT) AS null_count FROM (
  UNPIVOT (SELECT {', '.join(f"count_if({c} IS NULL) AS {c}" for c in
    ['incident_id', 'start_time', 'event_type', 'event_cause', 'zone', 'junction', 'priority', 'latitude',
     'longitude', 'requires_road_closure', 'description', 'reported_at', 'updated_by'])} FROM deduped)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count)"""


def _top(col: str, k: int) -> str:
    return (f"WITH {DEDUP} SELECT {col}, CAST(count(*) AS BIGINT) AS incidents FROM deduped "
            f"WHERE {col} IS NOT NULL GROUP BY {col} ORDER BY incidents DESC, {col} LIMIT {k}")


TOP_CAUSES = _top("event_cause", 15)
TOP_JUNCTIONS = _top("junction", 15)
INCIDENTS_BY_ZONE = (f"WITH {DEDUP} SELECT zone, CAST(count(*) AS BIGINT) AS incidents FROM deduped "
                     "WHERE zone IS NOT NULL GROUP BY zone")
CLOSURE_VALUE_COUNTS = (f"WITH {DEDUP} SELECT requires_road_closure, CAST(count(*) AS BIGINT) AS incidents "
                        "FROM deduped WHERE requires_road_closure IS NOT NULL GROUP BY 1")
INCIDENTS_BY_HOUR = (f"WITH {PREPARED} SELECT hour, CAST(count(*) AS BIGINT) AS incidents FROM processed "
                     "WHERE hour IS NOT NULL GROUP BY hour")
_DAYS = "SELECT * FROM (VALUES ('Monday',1),('Tuesday',2),('Wednesday',3),('Thursday',4),('Friday',5),('Saturday',6),('Sunday',7)) d(day_name, day_number)"
INCIDENTS_BY_WEEKDAY = f"""WITH {PREPARED}, days AS ({_DAYS}),
c AS (SELECT day_name, count(*) AS n FROM processed WHERE start_time IS NOT NULL GROUP BY 1)
SELECT days.day_name, CAST(days.day_number AS INTEGER) AS day_number, CAST(coalesce(c.n, 0) AS BIGINT) AS incidents
FROM days LEFT JOIN c USING (day_name) ORDER BY day_number"""
WEEKDAY_HOUR_COUNTS = f"""WITH {PREPARED}, days AS ({_DAYS}),
hours AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24)),
c AS (SELECT day_name, hour, count(*) AS n FROM processed WHERE start_time IS NOT NULL GROUP BY 1, 2)
SELECT d.day_name, h.hour, CAST(coalesce(c.n, 0) AS BIGINT) AS incidents
FROM days d, hours h LEFT JOIN c ON c.day_name = d.day_name AND c.hour = h.hour"""
CAUSE_ZONE_CROSSTAB = f"""WITH {DEDUP},
top AS (SELECT event_cause FROM deduped WHERE event_cause IS NOT NULL GROUP BY 1
        ORDER BY count(*) DESC, event_cause LIMIT 10),
rows_ AS (SELECT event_cause, zone FROM deduped WHERE zone IS NOT NULL AND event_cause IN (SELECT * FROM top)),
c AS (SELECT event_cause, zone, count(*) AS n FROM rows_ GROUP BY 1, 2)
SELECT ca.event_cause, z.zone, CAST(coalesce(c.n, 0) AS BIGINT) AS incidents
FROM (SELECT DISTINCT event_cause FROM rows_) ca, (SELECT DISTINCT zone FROM rows_) z
LEFT JOIN c ON c.event_cause = ca.event_cause AND c.zone = z.zone"""
IMPACT_CATEGORY_COUNTS = (f"WITH {PREPARED} SELECT impact_category, CAST(count(*) AS BIGINT) AS incidents "
                          "FROM processed GROUP BY 1")
OVERVIEW_KPIS = f"""WITH {DEDUP} SELECT CAST(count(*) AS BIGINT) AS total_incidents,
CAST(count(DISTINCT junction) AS BIGINT) AS junctions, CAST(count(DISTINCT zone) AS BIGINT) AS zones,
CAST(count(*) FILTER (WHERE requires_road_closure) AS BIGINT) AS road_closures FROM deduped"""
DIMENSION_VALUES = f"""WITH {PREPARED} SELECT DISTINCT dimension, value FROM (
UNPIVOT (SELECT event_type, event_cause, zone, junction, priority, day_name, month FROM processed)
ON event_type, event_cause, zone, junction, priority, day_name, month INTO NAME dimension VALUE value)
WHERE value IS NOT NULL"""
MEAN_LOCATION = (f"WITH {DEDUP} SELECT avg(latitude) AS mean_latitude, avg(longitude) AS mean_longitude "
                 "FROM deduped")
ZONE_RISK_SCORES = (f"WITH {DEDUP} SELECT zone, {_pct('requires_road_closure')} AS risk_score FROM deduped "
                    "WHERE zone IS NOT NULL GROUP BY zone")
JUNCTION_RISK_SCORES = (f"WITH {DEDUP} SELECT junction, {_pct('requires_road_closure')} AS requires_road_closure "
                        "FROM deduped WHERE junction IS NOT NULL GROUP BY junction")
TOP_RISK_ZONES = (f"WITH {DEDUP} SELECT zone, {_pct('requires_road_closure')} AS risk_score FROM deduped "
                  "WHERE zone IS NOT NULL GROUP BY zone ORDER BY risk_score DESC NULLS LAST, zone LIMIT 10")
TOP_RISK_JUNCTIONS = (f"WITH {DEDUP} SELECT junction, {_pct('requires_road_closure')} AS risk_score FROM deduped "
                      "WHERE junction IS NOT NULL GROUP BY junction "
                      "ORDER BY risk_score DESC NULLS LAST, junction LIMIT 10")
ZONE_CLOSURE_MULTIPLIERS = (f"WITH {DEDUP} SELECT zone, round_even(1 + avg(CAST(requires_road_closure AS INTEGER)), 2) "
                            "AS zone_multiplier FROM deduped WHERE zone IS NOT NULL GROUP BY zone")
CAUSE_CLOSURE_RATES = f"""WITH {DEDUP} SELECT event_cause, CAST(count(*) AS BIGINT) AS incidents,
CAST(count(*) FILTER (WHERE requires_road_closure) AS BIGINT) AS closures, {_pct('requires_road_closure')} AS closure_rate_pct
FROM deduped WHERE event_cause IS NOT NULL GROUP BY 1"""
ZONE_HOUR_CLOSURE_RATES = f"""WITH {PREPARED} SELECT zone, hour, CAST(count(*) AS BIGINT) AS incidents,
{_pct('requires_road_closure')} AS closure_rate_pct FROM processed
WHERE zone IS NOT NULL AND hour IS NOT NULL GROUP BY 1, 2"""
ZONE_MONTHLY_TREND = f"""WITH {PREPARED} SELECT zone, strftime(start_time, '%Y-%m') AS year_month,
CAST(count(*) AS BIGINT) AS incidents, CAST(count(*) FILTER (WHERE requires_road_closure) AS BIGINT) AS closures,
{_pct('requires_road_closure')} AS closure_rate_pct FROM processed
WHERE zone IS NOT NULL AND start_time IS NOT NULL GROUP BY 1, 2"""
ZONE_IMPACT_MIX = (f"WITH {PREPARED} SELECT zone, impact_category, CAST(count(*) AS BIGINT) AS incidents "
                   "FROM processed WHERE zone IS NOT NULL GROUP BY 1, 2")
INGEST_QUALITY_SUMMARY = f"""WITH {DEDUP}
SELECT (SELECT CAST(count(*) AS BIGINT) FROM incident_log) AS raw_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM incident_log) - CAST(count(*) AS BIGINT) AS duplicate_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT incident_id FROM deduped GROUP BY 1 HAVING count(*) > 1)) AS revised_incidents,
  CAST(count_if(start_time IS NOT NULL AND NOT coalesce(
     regexp_full_match(start_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
     AND try_strptime(start_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS BIGINT) AS bad_start_times,
  CAST(count_if(start_time IS NULL) AS BIGINT) AS null_start_times,
  CAST(count_if(requires_road_closure IS NULL) AS BIGINT) AS null_labels,
  CAST(count(*) FILTER (WHERE latitude = 0.0 AND longitude = 0.0) AS BIGINT) AS zero_locations,
  CAST(count_if(coalesce(regexp_matches(zone, '^\\s|\\s$'), false) OR coalesce(regexp_matches(junction, '^\\s|\\s$'), false)) AS BIGINT) AS padded_names
FROM deduped"""
CONFLICTING_REVISIONS = f"""WITH {DEDUP} SELECT incident_id, CAST(count(*) AS BIGINT) AS versions,
CAST(count(*) FILTER (WHERE requires_road_closure) AS BIGINT) AS closure_true,
CAST(count(*) FILTER (WHERE NOT requires_road_closure) AS BIGINT) AS closure_false,
arg_max(requires_road_closure, reported_at) AS latest_label
FROM deduped GROUP BY incident_id HAVING closure_true > 0 AND closure_false > 0"""
LATE_REPORTS_BY_ZONE = f"""WITH {PREPARED}, t AS (
  SELECT zone, start_time IS NOT NULL AS timed,
         reported_at > timezone('UTC', start_time) + INTERVAL 24 HOUR AS late FROM processed WHERE zone IS NOT NULL)
SELECT zone, CAST(count_if(timed) AS BIGINT) AS timed_incidents,
  CAST(count_if(timed AND late) AS BIGINT) AS late_reports,
  CASE WHEN count_if(timed) > 0 THEN round_even(100.0 * count_if(timed AND late) / count_if(timed), 2) END AS late_share_pct
FROM t GROUP BY zone"""
JUNCTION_ZONE_CONFLICTS = f"""WITH {DEDUP}, p AS (
  SELECT junction, zone, count(*) AS n FROM deduped WHERE junction IS NOT NULL AND zone IS NOT NULL GROUP BY 1, 2)
SELECT junction, CAST(count(*) AS BIGINT) AS zones, arg_min(zone, (-n, zone)) AS main_zone,
  CAST(sum(n) - max(n) AS BIGINT) AS off_zone_rows FROM p GROUP BY junction HAVING count(*) >= 2"""
JUNCTION_INCIDENT_PROFILE = f"""WITH {PREPARED} SELECT junction, CAST(count(*) AS BIGINT) AS incidents,
CAST(count(*) FILTER (WHERE requires_road_closure) AS BIGINT) AS closures, avg(impact_score) AS mean_impact_score,
CAST(count(DISTINCT zone) AS BIGINT) AS zones, min(start_time) AS first_start, max(start_time) AS last_start,
CAST(count_if(latitude IS NOT NULL AND longitude IS NOT NULL) AS BIGINT) AS located_incidents
FROM processed WHERE junction IS NOT NULL GROUP BY junction"""
JUNCTION_VERTICES = f"""WITH {DEDUP} SELECT junction, avg(latitude) AS latitude, avg(longitude) AS longitude,
avg(CAST(requires_road_closure AS INTEGER)) AS risk, CAST(count(*) AS BIGINT) AS incidents FROM deduped
WHERE junction IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND requires_road_closure IS NOT NULL
GROUP BY junction"""
_KM = """sqrt(pow(6378.137 * (1 - e2) / pow(1 - e2 * pow(sin(m), 2), 1.5) * (la2 - la1), 2)
        + pow(6378.137 / sqrt(1 - e2 * pow(sin(m), 2)) * cos(m) * (lo2 - lo1), 2))"""
ROUTE_REQUEST_DISTANCES = f"""WITH {DEDUP}, v AS (
  SELECT junction, avg(latitude) AS lat, avg(longitude) AS lon FROM deduped
  WHERE junction IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND requires_road_closure IS NOT NULL
  GROUP BY junction),
p AS (SELECT r.request_id, radians(a.lat) AS la1, radians(a.lon) AS lo1, radians(b.lat) AS la2, radians(b.lon) AS lo2,
        (radians(a.lat) + radians(b.lat)) / 2 AS m, (1 / 298.257223563) * (2 - 1 / 298.257223563) AS e2
      FROM route_requests r LEFT JOIN v a ON a.junction = r.blocked_junction LEFT JOIN v b ON b.junction = r.destination)
SELECT request_id, {_KM} AS distance_km FROM p"""
CLOSURE_FEATURE_TABLE = f"""WITH {PREPARED} SELECT incident_id, reported_at, event_type, event_cause, zone, junction,
priority, hour, day_name, month, latitude, longitude,
CAST(CASE WHEN day_name IN ('Saturday', 'Sunday') THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
CAST(CASE WHEN hour BETWEEN 7 AND 10 OR hour BETWEEN 17 AND 20 THEN 1 ELSE 0 END AS INTEGER) AS is_peak_hour,
requires_road_closure FROM processed WHERE requires_road_closure IS NOT NULL"""
LATEST_INCIDENT_VERSIONS = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY reported_at DESC) AS rn,
         CAST(count(DISTINCT reported_at) OVER (PARTITION BY incident_id) AS INTEGER) AS version_count
  FROM incident_log) WHERE rn = 1"""
PREPARE_INCIDENTS = f"WITH {PREPARED} SELECT * FROM processed"
HOURLY_JUNCTION_COUNTS = f"""WITH {DEDUP}, p AS (
  SELECT junction, requires_road_closure, reported_at,
         timezone('UTC', CASE WHEN regexp_full_match(start_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                          THEN try_strptime(start_time, '%Y-%m-%d %H:%M:%S') END) AS st
  FROM deduped)
SELECT junction, date_trunc('hour', st) AS window_start, CAST(count(*) AS BIGINT) AS incidents,
  CAST(count(*) FILTER (WHERE requires_road_closure) AS BIGINT) AS closures
FROM p WHERE junction IS NOT NULL AND st IS NOT NULL AND reported_at <= st + INTERVAL 24 HOUR
GROUP BY 1, 2"""

ZONE_PEAK_LOAD = f"""WITH {PREPARED},
periods AS (SELECT * FROM (VALUES ('peak', true, 7), ('off-peak', false, 17)) AS p(period, peak, hours)),
zones AS (SELECT DISTINCT zone FROM processed WHERE zone IS NOT NULL)
SELECT zone, period, count(i.hour) AS incidents,
       count(*) FILTER (WHERE i.hour IS NOT NULL AND i.requires_road_closure) AS closures,
       count(i.hour) / hours AS incidents_per_clock_hour
FROM zones CROSS JOIN periods
LEFT JOIN (SELECT zone, hour, requires_road_closure, hour IN (8, 9, 10, 17, 18, 19, 20) AS peak FROM processed) i
  USING (zone, peak)
GROUP BY zone, period, hours"""

JUNCTION_HOTSPOT_TREND = f"""WITH {PREPARED},
rates AS (
  SELECT junction, date_trunc('month', start_time) AS month, count(*) AS incidents,
         count(*) FILTER (WHERE requires_road_closure) AS closures,
         100 * avg(CAST(requires_road_closure AS INTEGER)) AS closure_rate_pct
  FROM processed WHERE junction IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL)
SELECT r.junction, strftime(r.month, '%Y-%m') AS year_month, r.incidents, r.closures, r.closure_rate_pct,
       p.closure_rate_pct AS previous_rate_pct, r.closure_rate_pct - p.closure_rate_pct AS change_pct_points,
       r.closure_rate_pct > p.closure_rate_pct AS getting_worse
FROM rates r LEFT JOIN rates p ON p.junction = r.junction AND p.month = r.month - INTERVAL 1 MONTH"""
CLOSURE_HISTORY = f"""WITH {DEDUP}, v AS (
  SELECT incident_id, reported_at, junction, zone, requires_road_closure AS closed,
         lead(reported_at) OVER (PARTITION BY incident_id ORDER BY reported_at) AS next_at FROM deduped),
{", ".join(f"""{place}_history AS (
  SELECT r.incident_id, r.reported_at, count(*) AS incidents, count_if(h.closed) AS closures
  FROM v r JOIN v h ON h.{place} = r.{place} AND h.incident_id <> r.incident_id AND h.reported_at < r.reported_at
    AND h.reported_at >= r.reported_at - INTERVAL 720 HOUR AND (h.next_at IS NULL OR h.next_at >= r.reported_at)
  GROUP BY ALL)""" for place in ("junction", "zone"))}
SELECT incident_id, reported_at,
  CASE WHEN junction IS NOT NULL THEN coalesce(j.incidents, 0) END AS junction_incidents,
  CAST(CASE WHEN junction IS NOT NULL THEN coalesce(j.closures, 0) END AS BIGINT) AS junction_closures,
  CASE WHEN zone IS NOT NULL THEN coalesce(z.incidents, 0) END AS zone_incidents,
  CAST(CASE WHEN zone IS NOT NULL THEN coalesce(z.closures, 0) END AS BIGINT) AS zone_closures
FROM v LEFT JOIN junction_history j USING (incident_id, reported_at) LEFT JOIN zone_history z USING (incident_id, reported_at)"""
