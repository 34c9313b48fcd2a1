"""flowlens: sliding-window traffic features over network flow logs, built on Spark.

The package turns flow records from Zeek, CIC-IDS and NetFlow sensors (or an already
canonical flow table) into per-window feature tables seen through three lenses: the whole
network, each source host and each destination. All work is expressed with the DataFrame
API so that Catalyst plans it and the cluster runs it.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
