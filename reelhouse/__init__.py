"""reelhouse: film catalogue and award analytics on Spark.

The package turns raw catalogue snapshots and award nomination feeds into a
normalised warehouse, answers reporting questions over it, applies batches of
edits with an audit log, and serves the dashboard's filtered analytics.  Every
job is a DataFrame plan, so the same code runs on a laptop and on a cluster.

Modules:

* ``reelhouse.sources``   -- reading the raw tables and CSV exports, writing tables.
* ``reelhouse.functions`` -- reusable Column expressions and SQL functions.
* ``reelhouse.operators`` -- generic table transforms, id assignment and checks.
* ``reelhouse.plans``     -- the warehouse, reports, edits and dashboard jobs.
* ``reelhouse.streaming`` -- streaming upserts of the snapshot feeds.
"""

from reelhouse.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
