"""dockstat: weekday usage profiles of a station-based bike-share network on Spark.

Trips are read from delivered trip tables or raw JSON Lines files, every trip is
turned into a departure at its origin and an arrival at its destination, and the
counts are divided by the number of observed days per weekday to give each
station's typical Monday, Tuesday, ... Sunday. Every step is a DataFrame
transformation, so the work is planned by Catalyst and spread over the cluster.

Packages:

* ``dockstat.sources``   -- table readers, raw line parsing, count/coverage logs
* ``dockstat.functions`` -- column expressions (start date rule, JSON helpers)
* ``dockstat.operators`` -- deliveries, trips, counts, profiles, reports, checks
* ``dockstat.plans``     -- the staged batch jobs, incremental refresh, history
* ``dockstat.streaming`` -- the streaming form of the raw-file job
* ``dockstat.jobs``      -- one ``(spark, tables_dir)`` entry point per query
"""

WEEKDAY_NAMES = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
