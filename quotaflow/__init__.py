"""quotaflow: a Spark-native sales-commission engine.

Supplier commission statements arrive as cell grids in many layouts. quotaflow cleans them,
credits each line to a sales rep through an effective-dated territory, merges the lines into
one fact table and computes two-tier commission, tier-2 dates and performance against
objectives. Every step is a DataFrame transformation, so the same code runs on a laptop and
on a cluster.
"""

__all__ = ["session"]
