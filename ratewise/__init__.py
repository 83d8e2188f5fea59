"""ratewise: predict the star rating a user would give a business, on Spark.

The package turns local-business review data (businesses, reviewers, reviews,
tips, photos, check-ins and rating-pair files) into scaled per-pair features,
trains and scores rating models (a data-parallel dense network, gradient-boosted
trees and item-based collaborative filtering), compares them by RMSE and writes
predictions.  Every step is a DataFrame plan: only statistics and model
parameters ever reach the Spark driver.

Layout:

* ``sources``   declared schemas, table readers, text and file sinks
* ``functions`` column expressions (parsing, tokenising, formatting)
* ``operators`` reusable DataFrame operators (scaling, skew-aware joins,
  sequential indexing, top-k, sketches)
* ``models``    the rating models and their evaluation
* ``plans``     the jobs: one function per query, taking ``(spark, data_dir)``
* ``streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
