"""netweave: network analytics on Spark DataFrames.

A graph is an edge DataFrame (``src``, ``dst`` and optionally ``timestamp``)
plus, where it matters, a node DataFrame (``node``).  Every operator is a
plain function from DataFrames to a DataFrame, built from Spark's own
expressions so that Catalyst plans, prunes and distributes the work.

Sub-packages:

* ``sources``   -- loading and cleaning edge, node and link tables, graph
  views derived from other tables, and result tables on disk.
* ``functions`` -- column expressions shared by the operators (strict time
  parsing, reproducible hash sampling, salt buckets).
* ``operators`` -- graph preparation, PageRank, triangles and clustering,
  per-day analysis and skew handling.
* ``plans``     -- reports and end-to-end jobs composed from the operators,
  and ready-made queries over a folder of tables.
* ``streaming`` -- Structured Streaming jobs that keep edge tables, degrees,
  per-day sizes and per-day ranks current as records arrive.
"""

__version__ = "0.1.0"
