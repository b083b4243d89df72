"""Row-by-row reference implementations in plain Python, based on each query's intended output.

Nothing here uses Spark, the library or its SQL. Each public function in ``reports``, ``activity``,
``audits`` and ``older_rules`` is named after a query and returns its expected rows for a
``ReferenceDataset``.
"""
