"""Trading signals from corporate disclosures (form 8-K), on Apache Spark.

Raw filings land in Bronze, are enriched into Silver and get a sentiment, a trading signal and a
recommended action in Gold. Reports, SQL views, streams and models are built on those tables.
"""

__version__ = "0.2.0"
