"""tickwork: schedule analytics on Spark.

Working-day calendars, date rolling, expansion of recurrence rules into planned
runs, due-window matching against poll ticks, and reconciliation and summaries
of run attempts, stored outcome logs and procedure step events -- all as
DataFrame and Structured Streaming operators that scale with the data.
"""

__version__ = "0.1.0"
