"""mercator: market-data and place-recommendation jobs on Apache Spark.

The package is a set of DataFrame -> DataFrame functions:

* ``sources``    reading landed tables and topics, cleaning them, quarantining bad rows
* ``functions``  column expressions (JSON parsing, geometry, number formatting, metrics)
* ``operators``  the building blocks (indicators, features, models, joins, change feeds)
* ``plans``      end-to-end jobs that read a folder of tables and return one result
* ``streaming``  Structured Streaming versions of the jobs that run on topics
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
