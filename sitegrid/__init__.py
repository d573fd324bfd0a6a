"""sitegrid: cleaning, enrichment and reconciliation of outdoor-advertising inventory on Spark.

The library is a set of DataFrame -> DataFrame operators (``sitegrid.operators``), Column
expressions (``sitegrid.functions``), file and table connectors (``sitegrid.sources``),
whole jobs over a folder of tables (``sitegrid.plans``) and incremental jobs
(``sitegrid.streaming``).
"""

__version__ = "0.1.0"
