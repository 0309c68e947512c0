"""Engagement analytics over repeated video metric snapshots, as Spark DataFrame operators.

Subpackages:

* ``sources``: readers for the stored tables, response parsers and the writers of reports and
  table versions.
* ``functions``: column helpers (exact rounding, rates, percent change, times, labels).
* ``operators``: ``DataFrame -> DataFrame`` steps: cleaning, ranking, trends, quality checks,
  browsing, summaries, upserts.
* ``plans``: whole jobs over a folder of tables (analytics run, collector run, and one job
  per query).
* ``streaming``: incremental versions of the collector, the upsert and the per-video views.
"""

__version__ = "0.1.0"
