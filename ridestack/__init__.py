"""ridestack: a Spark-native warehouse for ride-hailing change logs.

Layers, from the edge inwards:

* ``sources``   - landed NDJSON lines and zip archives, strict parsing, repair,
                  quarantine and typing of the four change logs.
* ``operators`` - generic DataFrame operators (first-write-wins loads, SCD2
                  history, point-in-time joins, box statistics, profiling).
* ``functions`` - column expressions shared by the layers (rounding, time
                  arithmetic, country lookups).
* ``plans``     - the ride-hailing model: raw tables, staging, dimensions,
                  the trip fact, reports, dashboard datasets, data checks and
                  the refresh jobs that materialise them.
* ``streaming`` - continuous landing of trip lines with restartable progress.
"""

__version__ = "0.1.0"
