"""Filter-performance metrics for an ad-moderation system, built on Spark DataFrames.

The package turns three day-partitioned event logs (automatic ``decisions``,
moderator ``dequeued`` reviews and rule-engine ``verdicts``) into the daily
tables a moderation team uses to tune its keyword and pattern filters:

* ``hit_facts`` pairs each moderator review with the filter trigger just
  before it, adds the filters' own auto-rejects, one row per matched token;
* ``redundancy_score`` scores every filter token for confirmed detections,
  detections nobody else made and false positives;
* ``decision_counts`` and ``fp_samples`` feed the dashboard.

Sub-packages:

``functions``  column expressions (time zones, JSON token arrays, token decoding)
``operators``  reusable DataFrame operators (as-of join, top-n per group, ...)
``sources``    declared-schema scans of day-partitioned logs and idempotent sinks
``plans``      the jobs and reports, as DataFrame -> DataFrame functions
``streaming``  Structured Streaming versions of the incremental jobs
``jobs``       one ``(spark, root)`` entry point per job or report
"""

__version__ = "0.1.0"
