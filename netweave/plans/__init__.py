"""Reports, end-to-end jobs and ready-made queries over a folder of tables.

* ``reports`` and ``jobs`` compose the operators into the pipeline's
  summaries and stored tables.
* ``network``, ``ranking``, ``clustering``, ``daily`` and ``skewstudy`` hold
  ready-made queries, each a function ``(spark, tables) -> DataFrame`` over a
  folder of parquet tables, with DuckDB SQL beside it that states the same
  result wherever it can be stated exactly.
"""
