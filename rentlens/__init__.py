"""rentlens: rental-listing cleaning, enrichment, text features and binary
classifiers expressed as Spark DataFrame jobs and ``pyspark.ml`` stages.

Subpackages:

* ``sources``   – declared schemas, readers, curated tables and writers.
* ``functions`` – ``Column -> Column`` cleaning and text helpers.
* ``operators`` – DataFrame operators: relational, profiling, imputation,
  encoding, tags, text analytics, sampling, models, metrics and tuning.
* ``plans``     – the cleaning recipes and the named jobs built from them.
* ``streaming`` – incremental, restart-safe versions of the keyed jobs.
"""

__version__ = "0.1.0"
