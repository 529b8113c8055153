"""Clickstream enrichment on Spark.

Turns a web-analytics tracker's raw logs (hits, visits, the action
dictionary and the notifications that announce hits) into flat 112-field
documents for analysis and model training, in batch and as a stream.
"""

__version__ = "0.1.0"
