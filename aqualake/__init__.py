"""aqualake: a Spark-native warehouse and analytics engine for metered water utilities.

The library turns an operational extract (neighborhoods, subscribers, meters,
readings and faults) into a validated star schema, scores consumption against
each subscriber's own history, and reports on consumption, faults and anomalies.
Every job is a lazy DataFrame plan; I/O happens only at the edges.
"""

__version__ = "0.1.0"
