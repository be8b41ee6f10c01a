"""arrearskit: loan-collections segmentation and outreach experiments on Spark.

The package turns raw borrower applications, an outreach log and payment events
into borrower profiles, recovery offers, a reproducible two-arm experiment and
the reports that read it out. Every transform is a lazy DataFrame function;
only the sinks and a few small parameter lookups run Spark actions.

Sub-packages:

* ``functions``  column helpers (rounding, clipping, keyed hashing, statistics)
* ``sources``    schemas, readers and writers for the tables and stage files
* ``operators``  the table operators (profiling, offers, experiment, reports, ...)
* ``plans``      whole jobs (the experiment run, SQL reports, query entry points)
* ``streaming``  restart-safe Structured Streaming ingest and live readouts
"""

__version__ = "0.1.0"
