"""courtside: basketball warehouse loading and statistical learning on Spark DataFrames.

Subpackages:

* ``sources``   -- declared extract schemas, readers and the warehouse catalog.
* ``functions`` -- column expressions (season labels, flags, rounding) and
  small numeric helpers for model-sized matrices and distribution tails.
* ``operators`` -- DataFrame-in, DataFrame-out transforms: deduplication,
  game reshaping, data-quality checks, profiling, features, models, metrics.
* ``plans``     -- jobs that bind operators to the league extracts and the
  modelling tables (one function per published query).
* ``streaming`` -- Structured Streaming jobs that keep staged tables current.
"""

__version__ = "0.1.0"
