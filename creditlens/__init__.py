"""creditlens: usage and billing analytics on Apache Spark.

Billing periods run from the 22nd to the 22nd in UTC.  ``creditlens.plans`` holds one function
per query, ``(spark, data_dir) -> DataFrame``; the DataFrame operators they compose live in
``creditlens.operators``, column expressions in ``creditlens.functions``, readers and sinks in
``creditlens.sources`` and Structured Streaming jobs in ``creditlens.streaming``.
"""

__version__ = "0.1.0"
