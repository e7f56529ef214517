"""paddock: motor-racing analytics on Apache Spark.

Loads a raw racing feed (circuits, teams, drivers, races, results, lap
times, pit stops, qualifying) into keyed processed tables, joins them into
a race-results fact table, and derives season standings, leaderboards and
lap, pit-stop and results analytics. Every job is a DataFrame plan; the
package ships no execution engine of its own.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
