"""riskframe: payment-risk analytics on Spark.

From a card-payment log and a user table, riskframe builds one behavioural
feature row per user, trains and evaluates a class-weighted boosted-tree fraud
model, tunes its decision threshold, scores new users and exports
cases for review.  Every step is a Spark DataFrame job: cleaning is column
expressions, per-user features are aggregates and windows keyed by user, and
training uses Spark's own boosted trees.
"""

from riskframe.session import checkpoint_dir, ensure_utc

__all__ = ["checkpoint_dir", "ensure_utc"]
