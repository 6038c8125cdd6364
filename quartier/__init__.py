"""quartier: segmentation of short-term rental listings on Spark.

The library reads scraped listing rows and raw CSV deliveries, cleans the
currency, licence and host-start text, builds 24-value feature vectors,
clusters listings with k-means and evaluates the segments (silhouettes,
centre profiles, elbow curves, map layers and dashboard figures).

Every operator is a function from DataFrames to a DataFrame. Only
model-sized values (k centres, per-feature statistics, run settings) ever
reach the Spark driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Task-side functions (pandas UDFs, streaming state functions) are shipped by
# value, so executors run them without the package being installed there.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
