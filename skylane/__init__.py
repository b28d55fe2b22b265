"""skylane: flight-delay prediction and itinerary ranking as Spark jobs.

The package turns raw flight-status, route-rating, weather-forecast,
connection and fare data into tables, builds a per-flight training table,
trains and evaluates delay classifiers with Spark ML, and ranks priced
itineraries for a whole table of search requests at once.

Layout:
  functions/  column expressions (keys, wall-clock times, text parsing)
  sources/    readers and writers at the edges (lists, lake, fares, text)
  operators/  DataFrame -> DataFrame transforms, one module per domain
  plans/      end-to-end jobs taking (spark, root) and reading the tables
  streaming/  incremental pick-up of fare-lookup files
"""

__version__ = "0.1.0"
