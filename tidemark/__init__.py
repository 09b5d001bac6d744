"""tidemark: Spark-native jobs for market alerts, click-log session reports and text-stream counting.

Every operator is a plain ``DataFrame -> DataFrame`` function so the same logic serves batch
reports and Structured Streaming micro-batches.  Sub-packages:

* ``sources``   - table, file and stream readers
* ``functions`` - column-expression helpers (JSON fields, text splitting, number formatting)
* ``operators`` - the data operators (decoding, alerts, signals, sessions, text windows, ML)
* ``plans``     - table-level queries and batch jobs that compose the operators
* ``streaming`` - long-running Structured Streaming jobs
"""

__version__ = "0.1.0"
