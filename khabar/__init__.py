"""khabar: headline topic analytics on Spark.

Turns stored news pages and broker message logs into clean headline
records, builds labelled corpora, trains and applies TF-IDF topic models,
flattens nested price-feed documents and reports on all of it, in batch
and on streams.  Every job is a DataFrame, Spark ML or Structured
Streaming plan; Python runs on executors only for HTML extraction.
"""

__version__ = "0.1.0"
