"""Spark-native analytics for geo-referenced wildfire incident records.

The package cleans and types raw fire reports, profiles them, builds model
features, trains classifiers and regressors with MLlib, finds geographic
hotspots with k-means, ingests later CSV deliveries in batch or as a stream,
and answers each question as a Spark DataFrame.
"""

__version__ = "0.1.0"
