"""bibcart: Spark jobs for bibliography records and loyalty-card purchase histories.

Sub-packages:

* ``sources``   -- readers and writers: Parquet tables, the raw XML dump, text histories.
* ``functions`` -- column expressions shared by several jobs (trimming, tokens, entities).
* ``operators`` -- DataFrame -> DataFrame building blocks (rankings, lookups, graph,
  purchase preparation, pattern mining, prediction, estimates).
* ``plans``     -- end-to-end jobs that read a folder of tables and return a DataFrame.
* ``streaming`` -- Structured Streaming jobs over the request log and purchase lines.
"""

__version__ = "0.1.0"
