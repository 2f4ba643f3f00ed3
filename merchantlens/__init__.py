"""Merchant transaction analytics on Spark.

The library turns a raw card-purchase log and a merchant dimension into
quality-checked clean sales and the business reports built on them.  Every
operator is a lazy ``DataFrame -> DataFrame`` function made of Spark's own
expressions; only the sinks and the batch job run actions.

Layout:

* ``schemas``    - the two table schemas, required columns, binding by name.
* ``functions``  - scalar column expressions (time labels, profit model, display text).
* ``operators``  - quality rules, deduplication, enrichment, ranking, sketches, robust statistics.
* ``sources``    - readers, the merchant CSV line parser, sinks.
* ``plans``      - the reports and audits, the batch job, the models.
* ``streaming``  - Structured Streaming versions of the gate and the running reports.
"""

__version__ = "0.1.0"
