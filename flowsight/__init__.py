"""flowsight: network traffic analytics and intrusion detection on Spark.

Packet captures become bidirectional flows and per-destination time profiles,
flows gain host and host-pair behaviour statistics, threshold detectors flag
floods and scans, and a boosted-tree classifier labels every flow with an
attack class.  Every operator is a function from DataFrame to DataFrame, so a
whole job stays one lazy plan that Catalyst can optimize.
"""

__version__ = "0.1.0"
