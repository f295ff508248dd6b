"""chainmart: wallet and transaction analytics on Spark.

Landed block-explorer replies and raw document exports become typed
transactions with exact decimal amounts; keyed merges load them into two
warehouse tables; staged, operational, intermediate and mart models are
built from those tables; quality checks and anomaly monitors run on the
results. Every job is a DataFrame plan over whole tables.

Layout:

* ``functions`` - column expressions (addresses, amounts, keys, extended JSON)
* ``sources`` - readers of landed replies and raw exports, warehouse writers
* ``operators`` - DataFrame -> DataFrame transformations (models, merges,
  reports, checks, monitors)
* ``plans`` - jobs that read a folder of tables and run one operator chain
* ``streaming`` - Structured Streaming versions of the ingest and mart jobs
"""

__version__ = "0.1.0"
