"""marketlens: retail, text and scoring analytics as Spark DataFrame jobs.

Every public function takes and returns DataFrames (or small model-sized
values), so Catalyst plans the whole job and the work scales with the
cluster. Subpackages:

- ``sources``   readers and writers (text lines, delimited files, LIBSVM,
  JSON documents, wide-column cells, Hive RCFile tables, JDBC)
- ``functions`` column expressions shared by the operators (splitting,
  segmentation, hashing)
- ``operators`` relational building blocks, statistics, text mining,
  frequent patterns, clustering, recommendation, topics, supervised models
- ``plans``     the end-to-end jobs over the warehouse tables
- ``streaming`` the incrementally maintained order report
"""

__version__ = "0.1.0"
