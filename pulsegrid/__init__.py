"""pulsegrid: wearable-device analytics as Spark DataFrame jobs.

The package loads activity, sleep, heart-rate and weight exports, aligns the
sensor feeds into a per-user, per-minute table, cleans and enriches the weight
log, and produces the weekday, sleep and weigh-in reports.  Every job is a
composition of built-in DataFrame operators, so Catalyst plans it and the work
is spread over the cluster by Spark's shuffles.

Subpackages:

* ``functions``  column expressions (time keys, integer arithmetic, rates)
* ``sources``    typed table loading, raw export-line parsing, sinks
* ``operators``  reusable transforms (downsampling, skew-safe lag, interval
                 matching, duplicate counting, feed checks, line fits)
* ``plans``      the named jobs, each a function of ``(spark, tables_dir)``
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
