"""orderflow: an order-event pipeline and star-schema warehouse built on PySpark.

The package turns marketplace order, item and payment rows into JSON events,
archives and cleans the event stream into a Parquet lake, stages it, and keeps
a Kimball star (two type-2 dimensions and an order-item fact) up to date.

Layout:
  functions/  scalar column helpers (lenient casts, date keys, labels)
  sources/    table readers, CSV extracts, stream and file-drop ingestion
  operators/  DataFrame -> DataFrame building blocks (events, cleaning,
              conformance, surrogate keys, SCD2 merge, fact assembly)
  plans/      jobs of (spark, data_dir) that run whole queries and reports
  streaming/  Structured Streaming pipelines sharing the batch operators
"""

__version__ = "0.1.0"
