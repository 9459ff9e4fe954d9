"""campusflow: Spark jobs that turn untidy school-office records into clean tables.

Four pipelines, each a set of DataFrame -> DataFrame operators plus end-to-end jobs:

* logs       -- daily login-log workbooks -> merged log, per-user counts, report lines
* rooms      -- room bookings from a timetable and a duty sheet -> room split,
                switch plans, reconciliation and alerts
* timetable  -- tables of Word timetables -> fixed eight-column lesson import rows
* comments   -- landed paged comment JSON -> top-level comments with nested replies

Sub-packages: ``functions`` (Column -> Column helpers), ``sources`` (table and Office
file readers), ``operators`` (pipeline operators), ``plans`` (jobs over a data folder),
``sinks`` (writers) and ``streaming`` (incremental versions of the recurring jobs).
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming"]
