"""pitwall: race analytics on Spark DataFrames.

Raw per-session racing tables (laps, weather, results, driver lists, calendar)
go in; lap features, driver-race features, reports and finishing-band models
come out. Every job is a lazy DataFrame plan keyed by session, so it runs the
same on one season or on every series and season at once.
"""

__version__ = "0.1.0"
