"""casewise: Spark jobs for case records that keep changing after creation.

The library keeps a rolling window of a mutable change feed (service requests,
tickets, claims) in sync with a warehouse table, types and cleans the records,
builds daily-volume, resolution-time and backlog marts, and checks the results
with constraints, quality monitors and key-level reconciliation.

Every operator is a function from DataFrames to a DataFrame; only the jobs in
``casewise.plans`` and ``casewise.streaming`` write anything.
"""

from casewise.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
