"""tagwave: hashtag, country and topic analytics over social-media posts on Spark.

Every operator is a lazy DataFrame transformation built from Spark's own
functions, so Catalyst can prune columns, push filters into the scan and
combine aggregates map-side. Jobs under ``tagwave.plans`` read tables from a
folder, compose the operators and write their outputs; ``tagwave.streaming``
keeps the same results up to date from arriving files.
"""

__version__ = "0.1.0"
