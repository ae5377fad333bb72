"""gridlake: layered (bronze / silver / gold) analytics for utility-grid telemetry on Spark.

The package turns landed grid feeds (asset master, meter readings, outage events,
hourly weather) into validated and quarantined tables, daily scorecards, asset risk
rankings and a library of dashboard queries, plus the operations reports that sit
beside them (model gateway traffic, warehouse spend, refresh timelines, saved tiles).
Everything is expressed with the DataFrame API so Catalyst plans it and the work
scales with the cluster.
"""

__version__ = "0.1.0"
