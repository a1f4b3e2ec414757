"""Film-catalogue analytics on Apache Spark.

Jobs live in ``filmlytics.plans`` (all of them by name in
``filmlytics.plans.registry.JOBS``); each takes a Spark session and a folder
of Parquet tables and returns a lazy DataFrame.  The building blocks they are
made of are plain ``DataFrame -> DataFrame`` functions in
``filmlytics.operators``, ``filmlytics.functions`` and ``filmlytics.sources``;
the arrival stream is in ``filmlytics.streaming``.
"""

__version__ = "0.1.0"
