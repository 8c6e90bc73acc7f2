"""seiscat: a Spark-native loader for published seismic bulletins.

Bulletin pages are fetched and parsed on executors, their event tables land as
CSV snapshots, snapshots are cleaned into typed rows and merged into an event
catalog partitioned by event month. Everything below is a DataFrame transform;
Python runs on executors only for HTTP fetches and HTML parsing.
"""

__all__ = ["schemas", "session"]
