"""sparkmine: data mining and statistics on Spark DataFrames.

The library prepares, profiles, samples, clusters, models, mines and
evaluates large tables and streams.  Every operator takes and returns
DataFrames; iterative fits keep only model-sized state on the driver.

Sub-packages:

* ``sources``   -- readers and writers (ARFF, CSV, LibSVM, text folders, tables)
* ``functions`` -- column expressions: hashing, entropies, special functions
* ``operators`` -- reusable table operators (scaling, binning, running sums,
  quantiles, neighbour joins, clustering, likelihood fits, learners, metrics)
* ``plans``     -- the jobs that run those operators on the project's tables
* ``streaming`` -- Structured Streaming jobs with checkpointed state
"""

__version__ = "0.1.0"
