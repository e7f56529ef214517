"""Reference SQL (DuckDB dialect) for the raw-table analytics and audits.

Each constant reads the raw tables registered as views under their own
names and states what the matching job in laps, careers and quality
returns.
"""

_LAPS = """SELECT DISTINCT * FROM lap_times
  WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL"""
_STOPS = """SELECT DISTINCT * FROM pit_stops
  WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND stop IS NOT NULL"""
_RESULTS = "SELECT DISTINCT * FROM results WHERE resultId IS NOT NULL"
_RACES = "SELECT DISTINCT * FROM races WHERE raceId IS NOT NULL"
_CIRCUITS = "SELECT DISTINCT * FROM circuits WHERE circuitId IS NOT NULL"
_DRIVERS = "SELECT DISTINCT * FROM drivers WHERE driverId IS NOT NULL"
_CONSTRUCTORS = "SELECT DISTINCT * FROM constructors WHERE constructorId IS NOT NULL"

FASTEST_LAP_PER_RACE = f"""
WITH l AS ({_LAPS} AND milliseconds IS NOT NULL)
SELECT raceId AS race_id, driverId AS driver_id, lap, milliseconds, time FROM l
QUALIFY milliseconds = min(milliseconds) OVER (PARTITION BY raceId)
"""

CIRCUIT_LAP_RECORDS = f"""
WITH l AS ({_LAPS} AND milliseconds IS NOT NULL), ra AS ({_RACES}), c AS ({_CIRCUITS})
SELECT c.circuitId AS circuit_id, c.name AS circuit_name, l.raceId AS race_id,
       ra.year AS race_year, l.driverId AS driver_id, l.lap, l.milliseconds
FROM l JOIN ra ON l.raceId = ra.raceId JOIN c ON ra.circuitId = c.circuitId
QUALIFY l.milliseconds = min(l.milliseconds) OVER (PARTITION BY c.circuitId)
"""

DRIVER_RACE_PACE = f"""
WITH l AS ({_LAPS})
SELECT raceId AS race_id, driverId AS driver_id, count(DISTINCT lap) AS laps,
       count(milliseconds) AS timed_laps, min(milliseconds) AS best_ms,
       avg(milliseconds) AS mean_ms, stddev_samp(milliseconds) AS stddev_ms
FROM l GROUP BY raceId, driverId
"""

OVERTAKES_PER_RACE = f"""
WITH l AS ({_LAPS}),
p AS (SELECT cur.raceId, prev.position - cur.position AS change
      FROM l cur JOIN l prev ON prev.raceId = cur.raceId AND prev.driverId = cur.driverId
                            AND prev.lap = cur.lap - 1)
SELECT raceId AS race_id,
       CAST(coalesce(sum(change) FILTER (WHERE change > 0), 0) AS BIGINT) AS places_gained,
       CAST(coalesce(sum(-change) FILTER (WHERE change < 0), 0) AS BIGINT) AS places_lost,
       count(*) FILTER (WHERE change <> 0) AS position_changes
FROM p GROUP BY raceId
"""

GAP_TO_LEADER = f"""
WITH l AS ({_LAPS}),
e AS (
  SELECT cur.raceId, cur.driverId, cur.lap,
         (SELECT CASE WHEN cur.lap >= 1 AND count(p.milliseconds) = cur.lap
                      THEN sum(p.milliseconds) END
          FROM l p WHERE p.raceId = cur.raceId AND p.driverId = cur.driverId
                     AND p.lap BETWEEN 1 AND cur.lap) AS elapsed_ms
  FROM l cur)
SELECT raceId AS race_id, driverId AS driver_id, lap, CAST(elapsed_ms AS BIGINT) AS elapsed_ms,
       CAST(elapsed_ms - min(elapsed_ms) OVER (PARTITION BY raceId, lap) AS BIGINT) AS gap_ms
FROM e
"""

RACE_LAP_LEADERS = f"""
WITH l AS ({_LAPS})
SELECT raceId AS race_id, driverId AS driver_id, count(DISTINCT lap) AS laps_led
FROM l WHERE position = 1 GROUP BY raceId, driverId
"""

STINT_LENGTHS = f"""
WITH s AS ({_STOPS})
SELECT raceId AS race_id, driverId AS driver_id, stop, lap,
       CAST(lap - coalesce(lag(lap) OVER (PARTITION BY raceId, driverId
            ORDER BY lap, TRY_CAST(stop AS BIGINT) NULLS FIRST, stop), 0) AS INTEGER) AS stint_laps
FROM s
"""

PIT_STOP_SUMMARY = f"""
WITH s AS ({_STOPS})
SELECT raceId AS race_id, driverId AS driver_id, count(DISTINCT stop) AS stops,
       CAST(sum(milliseconds) AS BIGINT) AS total_ms, min(milliseconds) AS shortest_ms,
       max(milliseconds) AS longest_ms
FROM s GROUP BY raceId, driverId
"""

TEAM_PIT_STOP_PERFORMANCE = f"""
WITH s AS ({_STOPS}), ra AS ({_RACES}),
e AS (SELECT DISTINCT raceId, driverId, constructorId FROM results
      WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND constructorId IS NOT NULL)
SELECT ra.year AS race_year, e.constructorId AS constructor_id, count(*) AS stops,
       count(s.milliseconds) AS timed_stops, avg(s.milliseconds) AS mean_ms,
       min(s.milliseconds) AS best_ms
FROM s JOIN e ON s.raceId = e.raceId AND s.driverId = e.driverId
       JOIN ra ON s.raceId = ra.raceId
GROUP BY ra.year, e.constructorId
"""

FASTEST_PIT_CREWS = f"""
WITH s AS ({_STOPS}), ra AS ({_RACES}),
e AS (SELECT DISTINCT raceId, driverId, constructorId FROM results
      WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND constructorId IS NOT NULL),
m AS (SELECT ra.year AS race_year, e.constructorId AS constructor_id, count(*) AS stops,
             median(s.milliseconds) AS median_ms
      FROM s JOIN e ON s.raceId = e.raceId AND s.driverId = e.driverId
             JOIN ra ON s.raceId = ra.raceId
      WHERE s.milliseconds IS NOT NULL GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY race_year ORDER BY median_ms) AS rank FROM m
"""

QUALIFYING_TO_FINISH_GAIN = """
WITH q AS (SELECT DISTINCT * FROM qualifying WHERE qualifyId IS NOT NULL AND position IS NOT NULL),
r AS (SELECT DISTINCT * FROM results WHERE resultId IS NOT NULL AND position IS NOT NULL)
SELECT q.qualifyId AS qualify_id, r.resultId AS result_id, q.raceId AS race_id,
       q.driverId AS driver_id, q.position AS qualifying_position, r.position AS finish_position,
       q.position - r.position AS places_gained
FROM q JOIN r ON q.raceId = r.raceId AND q.driverId = r.driverId
"""

CHAMPIONSHIP_PROGRESSION = f"""
WITH re AS ({_RESULTS}), ra AS ({_RACES}),
d AS (SELECT ra.year AS race_year, re.driverId AS driver_id, ra.date AS race_date,
             CAST(sum(re.points) AS DOUBLE) AS points_on_date
      FROM re JOIN ra ON re.raceId = ra.raceId GROUP BY ra.year, re.driverId, ra.date)
SELECT race_year, driver_id, race_date, points_on_date,
       sum(points_on_date) OVER (PARTITION BY race_year, driver_id ORDER BY race_date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cumulative_points
FROM d
"""

DRIVER_CAREER_SUMMARY = f"""
WITH re AS ({_RESULTS}), ra AS ({_RACES}), d AS ({_DRIVERS}),
x AS (SELECT re.driverId, min(ra.year) AS first_season, max(ra.year) AS last_season,
             count(DISTINCT re.raceId) AS starts,
             count(*) FILTER (WHERE re.position = 1) AS wins,
             count(*) FILTER (WHERE re.position IN (1, 2, 3)) AS podiums,
             CAST(sum(re.points) AS DOUBLE) AS total_points
      FROM re JOIN ra ON re.raceId = ra.raceId GROUP BY re.driverId)
SELECT x.driverId AS driver_id, d.name.forename || ' ' || d.name.surname AS driver_name,
       first_season, last_season, starts, wins, podiums, total_points
FROM x LEFT JOIN d ON x.driverId = d.driverId
"""

CONSTRUCTOR_RELIABILITY = f"""
WITH re AS ({_RESULTS}), ra AS ({_RACES})
SELECT ra.year AS race_year, re.constructorId AS constructor_id, count(*) AS entries,
       count(re.position) AS classified, count(*) - count(re.position) AS retirements,
       (count(*) - count(re.position)) / count(*) AS retirement_rate
FROM re JOIN ra ON re.raceId = ra.raceId GROUP BY ra.year, re.constructorId
"""

GRID_WIN_RATE = f"""
WITH re AS ({_RESULTS})
SELECT grid, count(*) AS starts, count(*) FILTER (WHERE position = 1) AS wins,
       (count(*) FILTER (WHERE position = 1)) / count(*) AS win_rate
FROM re WHERE grid IS NOT NULL GROUP BY grid
"""

NATIONALITY_WINS = f"""
WITH re AS ({_RESULTS}), d AS ({_DRIVERS})
SELECT d.nationality, count(*) AS starts, count(*) FILTER (WHERE re.position = 1) AS wins,
       count(DISTINCT re.driverId) FILTER (WHERE re.position = 1) AS winning_drivers
FROM re JOIN d ON re.driverId = d.driverId GROUP BY d.nationality
"""

TEAMMATE_HEAD_TO_HEAD = f"""
WITH re AS ({_RESULTS} AND position IS NOT NULL), ra AS ({_RACES}),
p AS (SELECT ra.year AS race_year, re.raceId, re.constructorId, re.driverId,
             min(re.position) AS place
      FROM re JOIN ra ON re.raceId = ra.raceId
      GROUP BY ra.year, re.raceId, re.constructorId, re.driverId)
SELECT a.race_year, a.constructorId AS constructor_id, a.driverId AS driver_a,
       b.driverId AS driver_b, count(*) AS races_together,
       count(*) FILTER (WHERE a.place < b.place) AS a_ahead,
       count(*) FILTER (WHERE b.place < a.place) AS b_ahead
FROM p a JOIN p b ON a.raceId = b.raceId AND a.constructorId = b.constructorId
                 AND a.driverId < b.driverId
GROUP BY a.race_year, a.constructorId, a.driverId, b.driverId
"""

POLE_TO_WIN_CONVERSION = f"""
WITH ra AS ({_RACES}),
poles AS (SELECT DISTINCT q.raceId, q.driverId, ra.year AS race_year
          FROM qualifying q JOIN ra ON q.raceId = ra.raceId
          WHERE q.position = 1 AND q.qualifyId IS NOT NULL AND q.driverId IS NOT NULL),
w AS (SELECT DISTINCT raceId, driverId FROM results WHERE resultId IS NOT NULL AND position = 1)
SELECT race_year, count(*) AS poles, count(w.raceId) AS converted,
       count(w.raceId) / count(*) AS conversion_rate
FROM poles LEFT JOIN w ON poles.raceId = w.raceId AND poles.driverId = w.driverId
GROUP BY race_year
"""

CIRCUIT_WINNERS = f"""
WITH re AS ({_RESULTS}), ra AS ({_RACES}), c AS ({_CIRCUITS}),
w AS (SELECT c.circuitId AS circuit_id, c.name AS circuit_name, re.driverId AS driver_id,
             count(*) AS wins
      FROM re JOIN ra ON re.raceId = ra.raceId JOIN c ON ra.circuitId = c.circuitId
      WHERE re.position = 1 GROUP BY c.circuitId, c.name, re.driverId)
SELECT * FROM w QUALIFY wins = max(wins) OVER (PARTITION BY circuit_id)
"""

RACE_WINNERS = f"""
WITH re AS ({_RESULTS}), ra AS ({_RACES}), d AS ({_DRIVERS}), k AS ({_CONSTRUCTORS})
SELECT re.resultId AS result_id, re.raceId AS race_id, ra.year AS race_year,
       ra.name AS race_name, re.driverId AS driver_id,
       d.name.forename || ' ' || d.name.surname AS driver_name,
       re.constructorId AS constructor_id, k.name AS constructor_name, re.points
FROM re JOIN ra ON re.raceId = ra.raceId
LEFT JOIN d ON re.driverId = d.driverId
LEFT JOIN k ON re.constructorId = k.constructorId
WHERE re.position = 1
"""

# Keys of the raw tables, in report order.
_RAW_KEYS = (
    ("circuits", ("circuitId",)), ("constructors", ("constructorId",)),
    ("drivers", ("driverId",)), ("races", ("raceId",)), ("results", ("resultId",)),
    ("results_late", ("resultId",)), ("lap_times", ("raceId", "driverId", "lap")),
    ("lap_times_late", ("raceId", "driverId", "lap")),
    ("pit_stops", ("raceId", "driverId", "stop")), ("qualifying", ("qualifyId",)),
)


def _profile(table: str, keys: tuple[str, ...]) -> str:
    null = " OR ".join(f"{k} IS NULL" for k in keys)
    k = ", ".join(keys)
    return f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows,
  (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))
    AS repeated_rows,
  (SELECT count(*) FROM {table} WHERE {null}) AS null_key_rows,
  (SELECT count(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {table} WHERE NOT ({null}))
                         GROUP BY {k} HAVING count(*) >= 2)) AS conflicting_keys"""


RAW_FEED_QUALITY = "\nUNION ALL\n".join(_profile(t, k) for t, k in _RAW_KEYS)

# (child table, child column, parent table, parent column)
_REFERENCES = (
    ("races", "circuitId", "circuits", "circuitId"),
    ("results", "raceId", "races", "raceId"),
    ("results_late", "raceId", "races", "raceId"),
    ("lap_times", "raceId", "races", "raceId"),
    ("pit_stops", "raceId", "races", "raceId"),
    ("qualifying", "raceId", "races", "raceId"),
    ("results", "driverId", "drivers", "driverId"),
    ("results_late", "driverId", "drivers", "driverId"),
    ("lap_times", "driverId", "drivers", "driverId"),
    ("pit_stops", "driverId", "drivers", "driverId"),
    ("qualifying", "driverId", "drivers", "driverId"),
    ("results", "constructorId", "constructors", "constructorId"),
    ("results_late", "constructorId", "constructors", "constructorId"),
    ("qualifying", "constructorId", "constructors", "constructorId"),
)

ORPHAN_REFERENCES = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS child_table, '{col}' AS child_column, '{p}' AS parent_table,
  count(*) AS orphan_rows, count(DISTINCT x.{col}) AS orphan_values
FROM {c} x WHERE x.{col} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pcol} = x.{col})"""
    for c, col, p, pcol in _REFERENCES)


def _diff(name: str, first: str, late: str, keys: tuple[str, ...]) -> str:
    k = ", ".join(keys)
    null = " OR ".join(f"{x} IS NULL" for x in keys)
    on = " AND ".join(f"f.{x} = l.{x}" for x in keys)
    return f"""SELECT '{name}' AS table_name, lk.n AS late_keys, ins.n AS inserted,
  lk.n - ins.n - unch.n AS updated, unch.n AS unchanged
FROM (SELECT count(*) AS n FROM (SELECT DISTINCT {k} FROM {late} WHERE NOT ({null}))) lk,
     (SELECT count(*) AS n FROM (SELECT DISTINCT {k} FROM {late} l WHERE NOT ({null})
        AND NOT EXISTS (SELECT 1 FROM {first} f WHERE {on}))) ins,
     (SELECT count(*) AS n FROM (SELECT DISTINCT {k} FROM (
        SELECT * FROM {late} WHERE NOT ({null})
        INTERSECT SELECT * FROM {first} WHERE NOT ({null})))) unch"""


LATE_DELIVERY_DIFF = (_diff("results_late", "results", "results_late", ("resultId",))
                      + "\nUNION ALL\n"
                      + _diff("lap_times_late", "lap_times", "lap_times_late",
                              ("raceId", "driverId", "lap")))


def _timing_ms(col: str) -> str:
    parts = f"string_split({col}, ':')"
    return f"""CASE WHEN regexp_full_match({col}, '[0-9]+(:[0-9]+){{0,2}}(\\.[0-9]+)?') THEN
  CAST(round(((CASE WHEN len({parts}) >= 3 THEN CAST({parts}[-3] AS BIGINT) ELSE 0 END) * 3600
            + (CASE WHEN len({parts}) >= 2 THEN CAST({parts}[-2] AS BIGINT) ELSE 0 END) * 60
            + CAST({parts}[-1] AS DECIMAL(18, 3))) * 1000) AS BIGINT) END"""


QUALIFYING_GAP_TO_POLE = f"""
WITH q AS (SELECT qualifyId, raceId, driverId,
                  least({_timing_ms('q1')}, {_timing_ms('q2')}, {_timing_ms('q3')}) AS best_ms
           FROM (SELECT DISTINCT * FROM qualifying WHERE qualifyId IS NOT NULL)
           WHERE raceId IS NOT NULL)
SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, best_ms,
       min(best_ms) OVER (PARTITION BY raceId) AS pole_ms,
       best_ms - min(best_ms) OVER (PARTITION BY raceId) AS gap_ms
FROM q
"""

PIT_STOP_DURATION_AUDIT = f"""
WITH s AS (SELECT *, {_timing_ms('duration')} AS parsed FROM ({_STOPS}))
SELECT raceId AS race_id, count(*) AS stops, count(parsed) AS parsed_durations,
       count(*) FILTER (WHERE parsed <> milliseconds) AS mismatches
FROM s GROUP BY raceId
"""

DRIVER_SEASON_SUMMARY = f"""
WITH re AS ({_RESULTS}), ra AS ({_RACES})
SELECT ra.year AS race_year, re.driverId AS driver_id, count(DISTINCT re.raceId) AS starts,
       count(*) FILTER (WHERE re.position = 1) AS wins,
       count(*) FILTER (WHERE re.position IN (1, 2, 3)) AS podiums,
       CAST(sum(re.points) AS DOUBLE) AS points, min(re.position) AS best_finish,
       count(*) FILTER (WHERE re.position IS NULL) AS not_classified
FROM re JOIN ra ON re.raceId = ra.raceId GROUP BY ra.year, re.driverId
"""

LAP_TIME_TEXT_AUDIT = f"""
WITH l AS (SELECT *, {_timing_ms('time')} AS parsed FROM ({_LAPS}))
SELECT raceId AS race_id, count(*) AS laps, count(parsed) AS parsed_times,
       count(*) FILTER (WHERE parsed <> milliseconds) AS mismatches
FROM l GROUP BY raceId
"""

NEUTRALISED_LAPS = f"""
WITH l AS ({_LAPS} AND milliseconds > 0),
p AS (SELECT raceId, lap, count(*) AS drivers, median(milliseconds) AS median_ms
      FROM l GROUP BY raceId, lap),
r AS (SELECT raceId, median(milliseconds) AS race_median_ms FROM l GROUP BY raceId)
SELECT p.raceId AS race_id, lap, drivers, median_ms, race_median_ms,
       median_ms / race_median_ms AS pace_ratio
FROM p JOIN r ON p.raceId = r.raceId
WHERE median_ms >= 1.2 * race_median_ms
"""

# Brute force: every driver's points after every race of the season.
TITLE_DECIDED_AT = f"""
WITH re AS ({_RESULTS}), ra AS ({_RACES}),
e AS (SELECT ra.year AS race_year, ra.date AS race_date, ra.name AS race_name, re.raceId,
             re.driverId, coalesce(CAST(re.points AS DOUBLE), 0) AS p
      FROM re JOIN ra ON re.raceId = ra.raceId),
scored AS (SELECT race_year, raceId, race_date, race_name, driverId, sum(p) AS p
           FROM e GROUP BY ALL),
cal AS (SELECT race_year, raceId, race_date, race_name, max(p) AS race_max,
               row_number() OVER (PARTITION BY race_year ORDER BY race_date, raceId) AS seq
        FROM scored GROUP BY race_year, raceId, race_date, race_name),
cal2 AS (SELECT c.*,
           (SELECT coalesce(sum(c2.race_max), 0) FROM cal c2
            WHERE c2.race_year = c.race_year AND c2.seq > c.seq) AS remaining,
           (SELECT count(*) FROM cal c2 WHERE c2.race_year = c.race_year AND c2.seq > c.seq)
             AS races_left
         FROM cal c),
pts AS (SELECT e.race_year, e.driverId, cal.seq, sum(e.p) AS p
        FROM e JOIN cal ON e.raceId = cal.raceId GROUP BY e.race_year, e.driverId, cal.seq),
tot AS (SELECT race_year, driverId, sum(p) AS total FROM pts GROUP BY race_year, driverId),
champ AS (SELECT race_year, driverId AS champion, total FROM tot t
          WHERE total = (SELECT max(total) FROM tot t2 WHERE t2.race_year = t.race_year)
            AND (SELECT count(*) FROM tot t3 WHERE t3.race_year = t.race_year
                 AND t3.total = t.total) = 1),
standing AS (SELECT c.race_year, c.seq, d.driverId,
                    (SELECT coalesce(sum(p), 0) FROM pts x WHERE x.race_year = c.race_year
                     AND x.driverId = d.driverId AND x.seq <= c.seq) AS cum
             FROM cal2 c JOIN (SELECT DISTINCT race_year, driverId FROM pts) d
               ON c.race_year = d.race_year),
grid AS (SELECT c.race_year, c.seq, c.raceId, c.race_name, c.races_left, c.remaining,
                ch.champion, ch.total,
                max(s.cum) FILTER (WHERE s.driverId = ch.champion) AS champion_points,
                coalesce(max(s.cum) FILTER (WHERE s.driverId <> ch.champion), 0) AS rival_best
         FROM cal2 c JOIN champ ch ON c.race_year = ch.race_year
         JOIN standing s ON s.race_year = c.race_year AND s.seq = c.seq
         GROUP BY ALL),
decided AS (SELECT * FROM grid WHERE champion_points > rival_best + remaining)
SELECT race_year, champion AS driver_id, total AS total_points, raceId AS race_id, race_name,
       races_left, champion_points - rival_best AS lead
FROM decided d
WHERE seq = (SELECT min(seq) FROM decided d2 WHERE d2.race_year = d.race_year)
"""

STINT_DEGRADATION = """
WITH laps AS (SELECT DISTINCT * FROM lap_times
              WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL),
best AS (SELECT raceId, min(milliseconds) AS best FROM laps GROUP BY raceId),
numbered AS (
  SELECT l.*, 1 + (SELECT count(DISTINCT s.lap) FROM pit_stops s
                   WHERE s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap < l.lap) AS stint,
         CASE WHEN l.milliseconds::BIGINT * 100 <= b.best::BIGINT * 107 THEN l.milliseconds END AS quick
  FROM laps l JOIN best b ON l.raceId = b.raceId)
SELECT raceId AS race_id, driverId AS driver_id, stint::INT AS stint, min(lap) AS first_lap,
       max(lap) AS last_lap, count(quick) AS quick_laps, avg(quick) AS mean_ms,
       CASE WHEN count(DISTINCT CASE WHEN quick IS NOT NULL THEN lap END) > 1
            THEN regr_slope(quick, lap) END AS slope_ms
FROM numbered GROUP BY ALL
"""
