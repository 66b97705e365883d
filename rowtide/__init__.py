"""rowtide: change-data-capture replication and table analytics on Spark.

The package is a set of plain DataFrame functions:

* ``sources``   - reading tables, change logs, JDBC databases and Avro files.
* ``functions`` - column expressions (JSON decoding, text collation, GUID checks).
* ``operators`` - relational, change-capture, table-loading, replica and layout operators.
* ``streaming`` - Structured Streaming jobs built on the same operators.
* ``plans``     - the end-to-end jobs, each a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
