"""tagsight: relate the tags people give to items (photos) to the categories a model predicts for them.

The package is a set of Spark DataFrame functions:

* ``tagsight.functions`` - column expressions (paths, line splitting, arrays, hashing, UTC time buckets).
* ``tagsight.sources`` - readers for file listings, label files and table folders.
* ``tagsight.operators`` - DataFrame -> DataFrame building blocks (vocabulary, scores, associations,
  features, forests, metrics, graphs, sketches, reports, validation, inference).
* ``tagsight.plans`` - whole queries and jobs that take ``(spark, data_dir)`` and return a DataFrame,
  some of which also write tables.
* ``tagsight.streaming`` - Structured Streaming versions of the ingest and scoring jobs.
"""

__version__ = "0.1.0"
