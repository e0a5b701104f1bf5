"""tallyhouse: a Spark-native sales warehouse.

Dirty sales and customer landing feeds are cleaned with declarative rules,
bad rows are quarantined with their reasons, and raw, silver and gold layers
are loaded incrementally through deduplication and repeatable keyed merges.
On the resulting star schema the package answers revenue, discount,
top-product, year-to-date and loyalty questions.

Layout:

* ``functions``  -- Column -> Column building blocks (parsing, cleaning, money).
* ``operators``  -- DataFrame -> DataFrame building blocks (validation, merges,
  reports, measures).
* ``sources``    -- readers and writers: landing JSON, warehouse tables,
  reject files, JDBC.
* ``plans``      -- runnable jobs over a folder of warehouse tables.
* ``streaming``  -- file-stream ingestion with checkpoints.
"""

__version__ = "0.1.0"
