"""roadsense: Spark-native analytics for a city traffic-control room.

The package turns a raw incident log into cleaned tables, risk reports, a
road-closure classifier, resource recommendations, a junction graph with
diversion routing, streaming updates and bounded-memory sketches.  Every
operator takes and returns Spark DataFrames so the work runs on the cluster.
"""

__version__ = "0.1.0"
