"""scriptorium: Spark jobs for a quote catalogue, its view log, collections,
refresh-token sessions, order requests and the API request log.

Subpackages:

* ``sources``   -- declared table schemas, readers, JSON ingest and snapshot sinks
* ``functions`` -- column expressions shared by the jobs (trimming, lengths, ...)
* ``operators`` -- reusable DataFrame operators (joins, windows, sets, folds, ...)
* ``plans``     -- the jobs themselves, bound to the stored tables
* ``streaming`` -- Structured Streaming versions of the stateful jobs
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
