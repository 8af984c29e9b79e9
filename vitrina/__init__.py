"""vitrina: a Spark engine that turns fetched online-shop pages into a clean product catalogue.

The work is split the way a Spark user would split it:

* ``vitrina.functions``  Column -> Column helpers (price parsing, attribute extraction,
  card field cleaning, run timing).  They compile to built-in Spark expressions only.
* ``vitrina.operators``  DataFrame -> DataFrame steps (card extraction, page outcomes,
  pagination, catalogue cleaning, sorting, global row index, run statistics).
* ``vitrina.sources``    readers and writers (page tables, the JSON-lines listing log,
  the CSV export, the page frontier).
* ``vitrina.streaming``  Structured Streaming jobs (incremental cleaning, running
  new-row counts, page ingestion with pagination state).
* ``vitrina.plans``      whole jobs over a folder of tables, one function per job.

Nothing runs at import time; every function takes the session or DataFrames it needs.
"""

from vitrina.profile import DEFAULT_PROFILE, ShopProfile

__all__ = ["DEFAULT_PROFILE", "ShopProfile"]
