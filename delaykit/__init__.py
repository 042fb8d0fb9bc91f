"""delaykit: flight delay and disruption analytics on Spark.

The package turns raw on-time flight records, carrier and airport reference
lists, carrier reviews, raw CSV deliveries and crawled review pages into
model-ready feature tables, then trains, saves, scores and evaluates
classification, regression and clustering models with ``pyspark.ml``.

Layout:

* ``delaykit.sources``   - readers and writers: tables, dimensions, CSV lines, HTML pages
* ``delaykit.functions`` - column expressions: code cleaning, labels, log scaling, hashing
* ``delaykit.operators`` - DataFrame operators: feature preparation, sampling, metrics,
  neighbour search, oversampling, audits
* ``delaykit.plans``     - end-to-end jobs that read tables and write results
* ``delaykit.streaming`` - Structured Streaming versions of the ingest and feature jobs
"""

__version__ = "0.1.0"
