"""statevec: Spark-native processing of aircraft state-vector snapshots.

Snapshot files are decoded into an append-only raw table (Bronze), validated,
normalised and deduplicated into a clean observation table (Silver), and
aggregated into dashboard metric tables (Gold). Every step is a DataFrame
transformation built from Spark's own operators, so Catalyst plans it and the
work scales with the cluster.
"""

from statevec import schemas

__all__ = ["schemas"]
