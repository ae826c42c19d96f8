"""fareflow: a Spark-native batch and streaming toolkit for taxi trip records.

It turns raw trip records and a taxi-zone lookup into a checked star schema
(a payments fact with admin, trips and locations dimensions), profiles and
validates the data on the way, and answers analytic questions over it. Every
step is a DataFrame plan that Spark optimises and distributes.

Sub-packages:

* ``sources``   - readers and writers (Parquet tables, CSV, JSON, staged versions)
* ``functions`` - column expressions shared by the operators
* ``operators`` - generic DataFrame -> DataFrame building blocks
* ``plans``     - the trip-specific model, reports and jobs
* ``streaming`` - Structured Streaming ingestion and aggregation jobs
"""

__version__ = "0.1.0"
