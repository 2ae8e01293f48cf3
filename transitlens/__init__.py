"""Transit network analytics on Spark.

The library works on two tables of a bus network: ``stops`` (one row per stop) and
``routes`` (one row per directed hop between two stops). It computes stop
connectivity, hubs, accessibility classes, travel-time statistics, bus line
frequencies, graph views and reports as lazy DataFrame transformations made from
built-in Spark functions, so every computation is planned by Catalyst and runs
distributed.

Subpackages:

* ``sources``   -- declared schemas, table readers, CSV import and export, raw line ingest
* ``functions`` -- Column -> Column helpers (classes, colours, labels, formatting)
* ``operators`` -- DataFrame -> DataFrame operators (connectivity, routes, graph, quality)
* ``plans``     -- composite outputs, batch jobs and one entry function per query
* ``streaming`` -- Structured Streaming versions of ingest and the running aggregates
"""

__version__ = "0.1.0"
