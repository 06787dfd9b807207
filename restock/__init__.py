"""restock: a Spark-native engine for grocery order-data quality and reorder prediction.

The package turns raw CSV drops into graded, routed rows; trains and stores a
random-forest reorder model; scores files, uploads and request batches; and
answers history queries over the prediction log.  Every job is a DataFrame
plan (or an MLlib pipeline / Structured Streaming query) so it scales out
with the cluster.
"""

__all__ = ["profiles", "session"]
