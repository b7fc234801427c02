"""orderhouse: a Spark-native warehouse for food-delivery order exports.

The library takes raw marketplace exports (orders, deliveries, payments,
stores, hubs, couriers, channels and a place gazetteer) through rule-driven
cleaning, offline reverse geocoding, a dimensional warehouse, store
segmentation by k-means and daily forecasts with rolling backtests.  Every
step is a DataFrame-to-DataFrame function, so Catalyst plans the whole chain
and the work scales with the cluster.

Subpackages:

* ``functions`` - column expressions (moment parsing, strict numbers,
  banding and recoding rules, great-circle distance, holiday calendar).
* ``sources`` - raw CSV folders, encoding detection, profiling, type
  inference and the versioned table store.
* ``operators`` - cleaning, deduplication, geocoding, clustering,
  forecasting and backtesting operators.
* ``plans`` - the warehouse load, reports and the named jobs.
* ``streaming`` - incremental loads with Structured Streaming.
"""

__version__ = "0.1.0"
