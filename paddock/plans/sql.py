"""Reference SQL (DuckDB dialect) for the fact table, standings and reports.

Each constant reads the raw tables registered as views under their own
names (circuits, races, results, drivers, constructors, ...) and states,
independently of the Spark plans, what the job returns. The tests run both
and compare.
"""

# Processed tables as the loads define them: NULL keys set aside, exact
# repeats once; then the fact table and its top-ten scoring.
FACT_CTES = """
WITH c AS (SELECT DISTINCT * FROM circuits WHERE circuitId IS NOT NULL),
ra AS (SELECT DISTINCT * FROM races WHERE raceId IS NOT NULL),
re AS (SELECT DISTINCT * FROM results WHERE resultId IS NOT NULL),
d AS (SELECT DISTINCT * FROM drivers WHERE driverId IS NOT NULL),
k AS (SELECT DISTINCT * FROM constructors WHERE constructorId IS NOT NULL),
race_results AS (
  SELECT ra.year AS race_year, ra.name AS race_name,
         CASE WHEN regexp_full_match(ra.time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(strftime(ra.date, '%Y-%m-%d') || ' ' || ra.time,
                                '%Y-%m-%d %H:%M:%S') END AS race_date,
         c.location AS circuit_location,
         d.name.forename || ' ' || d.name.surname AS driver_name,
         d.number AS driver_number, d.nationality AS driver_nationality,
         k.name AS team, re.grid, re.fastestLap AS fastest_lap, re.time AS race_time,
         re.points, re.position
  FROM re
  JOIN ra ON re.raceId = ra.raceId
  JOIN c ON ra.circuitId = c.circuitId
  JOIN d ON re.driverId = d.driverId
  JOIN k ON re.constructorId = k.constructorId),
calc AS (
  SELECT race_year, team, driver_name, position, points,
         CAST(11 - position AS INTEGER) AS calculated_points
  FROM race_results WHERE position <= 10)
"""

RACE_RESULTS_WITHOUT_STAMP = FACT_CTES + "SELECT * FROM race_results"

RACE_RESULTS_CALCULATED = FACT_CTES + "SELECT * FROM calc"

DRIVER_STANDINGS = FACT_CTES + """
SELECT race_year, driver_name, driver_nationality, team,
       CAST(sum(points) AS DOUBLE) AS total_points,
       count(*) FILTER (WHERE position = 1) AS wins,
       CAST(rank() OVER (PARTITION BY race_year
                         ORDER BY sum(points) DESC NULLS LAST,
                                  count(*) FILTER (WHERE position = 1) DESC) AS INTEGER) AS rank
FROM race_results
GROUP BY race_year, driver_name, driver_nationality, team
"""

CONSTRUCTOR_STANDINGS = FACT_CTES + """
SELECT race_year, team,
       CAST(sum(points) AS DOUBLE) AS total_points,
       count(*) FILTER (WHERE position = 1) AS wins,
       CAST(rank() OVER (PARTITION BY race_year
                         ORDER BY sum(points) DESC NULLS LAST,
                                  count(*) FILTER (WHERE position = 1) DESC) AS INTEGER) AS rank
FROM race_results
GROUP BY race_year, team
"""

SEASON_CHAMPIONS = FACT_CTES + """,
ds AS (
  SELECT race_year, driver_name, team, CAST(sum(points) AS DOUBLE) AS total_points,
         count(*) FILTER (WHERE position = 1) AS wins,
         rank() OVER (PARTITION BY race_year
                      ORDER BY sum(points) DESC NULLS LAST,
                               count(*) FILTER (WHERE position = 1) DESC) AS rnk
  FROM race_results GROUP BY race_year, driver_name, driver_nationality, team),
cs AS (
  SELECT race_year, team, CAST(sum(points) AS DOUBLE) AS total_points,
         count(*) FILTER (WHERE position = 1) AS wins,
         rank() OVER (PARTITION BY race_year
                      ORDER BY sum(points) DESC NULLS LAST,
                               count(*) FILTER (WHERE position = 1) DESC) AS rnk
  FROM race_results GROUP BY race_year, team)
SELECT race_year, 'driver' AS kind, driver_name AS name, team, total_points, wins
FROM ds WHERE rnk = 1
UNION ALL
SELECT race_year, 'team' AS kind, team AS name, team, total_points, wins
FROM cs WHERE rnk = 1
"""

_MEASURES = """count(*) AS total_races,
       CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS average_points"""

DOMINANT_DRIVERS = FACT_CTES + f"""
SELECT driver_name, {_MEASURES}
FROM calc GROUP BY driver_name HAVING count(*) > 50
ORDER BY average_points DESC, driver_name
"""

DOMINANT_DRIVERS_ERA = FACT_CTES + f"""
SELECT driver_name, {_MEASURES}
FROM calc WHERE race_year BETWEEN 2010 AND 2020
GROUP BY driver_name HAVING count(*) > 50
ORDER BY average_points DESC, driver_name
"""

DOMINANT_TEAMS = FACT_CTES + f"""
SELECT team AS team_name, {_MEASURES}
FROM calc GROUP BY team HAVING count(*) > 100
ORDER BY average_points DESC, team_name
"""

DOMINANT_TEAMS_ERA = FACT_CTES + f"""
SELECT team AS team_name, {_MEASURES}
FROM calc WHERE race_year BETWEEN 2010 AND 2020
GROUP BY team HAVING count(*) > 100
ORDER BY average_points DESC, team_name
"""

RANKED_DRIVERS = FACT_CTES + f"""
SELECT driver_name, {_MEASURES},
       CAST(rank() OVER (ORDER BY avg(calculated_points) DESC) AS INTEGER) AS rank
FROM calc GROUP BY driver_name HAVING count(*) > 50
ORDER BY rank, driver_name
"""

RANKED_TEAMS = FACT_CTES + f"""
SELECT team AS team_name, {_MEASURES},
       CAST(rank() OVER (ORDER BY avg(calculated_points) DESC) AS INTEGER) AS rank
FROM calc GROUP BY team HAVING count(*) > 100
ORDER BY rank, team_name
"""

_TOP_DRIVERS = """,
top AS (
  SELECT driver_name FROM (
    SELECT driver_name, rank() OVER (ORDER BY avg(calculated_points) DESC) AS rnk
    FROM calc GROUP BY driver_name HAVING count(*) > 50)
  WHERE rnk <= 10)
"""

TOP_DRIVERS_BY_SEASON = FACT_CTES + _TOP_DRIVERS + f"""
SELECT race_year, driver_name, {_MEASURES}
FROM calc WHERE driver_name IN (SELECT driver_name FROM top)
GROUP BY race_year, driver_name
ORDER BY race_year, average_points DESC, driver_name
"""

TOP_DRIVERS_CAREER = FACT_CTES + _TOP_DRIVERS + f"""
SELECT driver_name, {_MEASURES}
FROM calc WHERE driver_name IN (SELECT driver_name FROM top)
GROUP BY driver_name
ORDER BY average_points DESC, driver_name
"""

TOP_TEAMS_BY_SEASON = FACT_CTES + f""",
top AS (
  SELECT team_name FROM (
    SELECT team AS team_name, rank() OVER (ORDER BY avg(calculated_points) DESC) AS rnk
    FROM calc GROUP BY team HAVING count(*) > 100)
  WHERE rnk <= 5)
SELECT race_year, team AS team_name, {_MEASURES}
FROM calc WHERE team IN (SELECT team_name FROM top)
GROUP BY race_year, team
ORDER BY average_points DESC, race_year, team_name
"""

# Row counts of the four presentation tables.
TRANSFORM_COUNTS = FACT_CTES + """,
ds AS (SELECT DISTINCT race_year, driver_name, driver_nationality, team FROM race_results),
cs AS (SELECT DISTINCT race_year, team FROM race_results)
SELECT 'race_results' AS table_name, (SELECT count(*) FROM race_results) AS row_count
UNION ALL SELECT 'race_results_calculated', (SELECT count(*) FROM calc)
UNION ALL SELECT 'driver_standing', (SELECT count(*) FROM ds)
UNION ALL SELECT 'constructor_standing', (SELECT count(*) FROM cs)
"""

# Driver standings after the late results delivery replaced matching rows.
REFRESHED_DRIVER_STANDINGS = DRIVER_STANDINGS.replace(
    "re AS (SELECT DISTINCT * FROM results WHERE resultId IS NOT NULL),",
    """re AS (
  SELECT * FROM (SELECT DISTINCT * FROM results_late WHERE resultId IS NOT NULL)
  UNION ALL
  SELECT * FROM (SELECT DISTINCT * FROM results WHERE resultId IS NOT NULL) f
  WHERE NOT EXISTS (SELECT 1 FROM results_late l WHERE l.resultId = f.resultId)),""")

# Row counts of the nine reports with their default parameters.
REPORT_COUNTS = FACT_CTES + """,
dd AS (SELECT driver_name, avg(calculated_points) AS a FROM calc GROUP BY driver_name
       HAVING count(*) > 50),
tt AS (SELECT team, avg(calculated_points) AS a FROM calc GROUP BY team HAVING count(*) > 100),
dr AS (SELECT driver_name, rank() OVER (ORDER BY a DESC) AS r FROM dd),
tr AS (SELECT team, rank() OVER (ORDER BY a DESC) AS r FROM tt)
SELECT 'dominant_drivers' AS report, (SELECT count(*) FROM dd) AS rows
UNION ALL SELECT 'dominant_drivers_era', (SELECT count(*) FROM (
  SELECT driver_name FROM calc WHERE race_year BETWEEN 2010 AND 2020
  GROUP BY driver_name HAVING count(*) > 50))
UNION ALL SELECT 'dominant_teams', (SELECT count(*) FROM tt)
UNION ALL SELECT 'dominant_teams_era', (SELECT count(*) FROM (
  SELECT team FROM calc WHERE race_year BETWEEN 2010 AND 2020
  GROUP BY team HAVING count(*) > 100))
UNION ALL SELECT 'ranked_drivers', (SELECT count(*) FROM dd)
UNION ALL SELECT 'top_drivers_by_season', (SELECT count(*) FROM (
  SELECT DISTINCT race_year, driver_name FROM calc
  WHERE driver_name IN (SELECT driver_name FROM dr WHERE r <= 10)))
UNION ALL SELECT 'top_drivers_career', (SELECT count(*) FROM dr WHERE r <= 10
                                        AND driver_name IS NOT NULL)
UNION ALL SELECT 'ranked_teams', (SELECT count(*) FROM tt)
UNION ALL SELECT 'top_teams_by_season', (SELECT count(*) FROM (
  SELECT DISTINCT race_year, team FROM calc WHERE team IN (SELECT team FROM tr WHERE r <= 5)))
"""

DOMINANT_DRIVERS_BY_DECADE = FACT_CTES + f""",
g AS (SELECT CAST(floor(race_year / 10) * 10 AS INTEGER) AS decade, driver_name, {_MEASURES}
      FROM calc GROUP BY 1, 2 HAVING count(*) > 20)
SELECT *, CAST(rank() OVER (PARTITION BY decade ORDER BY average_points DESC) AS INTEGER) AS rank
FROM g QUALIFY rank <= 3
ORDER BY decade, rank, driver_name
"""

UNIFORM_SCALE_STANDINGS = FACT_CTES + """
SELECT race_year, driver_name, CAST(sum(calculated_points) AS BIGINT) AS calculated_points,
       count(*) AS top_ten_finishes, count(*) FILTER (WHERE position = 1) AS wins,
       CAST(rank() OVER (PARTITION BY race_year
                         ORDER BY sum(calculated_points) DESC NULLS LAST,
                                  count(*) FILTER (WHERE position = 1) DESC) AS INTEGER) AS rank
FROM calc GROUP BY race_year, driver_name
"""
