"""wellspring: wearable, location and medication analytics on Apache Spark.

Every transform is a plain ``DataFrame -> DataFrame`` function built from
Spark's built-in expressions, so Catalyst can push filters, prune columns and
plan shuffles. Jobs that read the raw tables and publish results live in
``wellspring.plans``; continuous variants live in ``wellspring.streaming``.
"""

__version__ = "0.1.0"
