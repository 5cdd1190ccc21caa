"""slotlens: capacity and booking analytics for clinic rosters on Apache Spark.

The package turns rosters (blocks), bookable slots and bookings into reports on
how much clinician time was offered, withdrawn, booked and used, how far ahead
patients book, and whether released slots come back into use.

Layout:
  sources/    declared schemas, table loading, snapshot publishing
  functions/  Column-level time helpers and business classifiers
  operators/  reusable DataFrame operators (interval joins, tiling, lifecycle)
  plans/      the reports, each a DataFrame built from the operators
  streaming/  Structured Streaming versions of the count reports
  jobs        one entry point per report taking (spark, source_dir)
"""

from slotlens.config import Config

__all__ = ["Config"]
