"""fwlens: firewall log analytics on Apache Spark.

Raw ``key=value`` firewall lines (forward traffic and VPN events), collector
records and uploaded export files become typed DataFrames, reports and
security views, all as lazy Spark DataFrame plans.
"""

__version__ = "0.1.0"
