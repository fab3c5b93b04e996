"""kelpie: Spark-native jobs for access logs, delimited records, dictionary
enrichment, keyed collections, word counts and message-log consumption.

Every job is a composition of DataFrame / Spark SQL operations so that
Catalyst prunes columns, pushes filters into the scan and plans partial
aggregation; the few Python steps run over Arrow batches.
"""

__version__ = "0.1.0"
