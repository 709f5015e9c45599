"""runnel: event- and text-stream analytics written as Spark DataFrame jobs.

Operators are plain ``DataFrame -> DataFrame`` functions (``runnel.operators``)
built from Spark SQL built-ins, so Catalyst keeps filters, projections and
partial aggregation in the JVM.  Jobs over stored tables live in
``runnel.plans``; continuous forms with checkpoints live in
``runnel.streaming``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
