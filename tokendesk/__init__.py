"""tokendesk: trade analytics and compliance reporting for a tokenized-securities desk, on Spark.

Every operator is a ``DataFrame -> DataFrame`` function (see ``tokendesk.operators``); whole jobs
that read tables by path and write their outputs live in ``tokendesk.plans``; continuous versions of
the intake and monitoring jobs live in ``tokendesk.streaming``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
