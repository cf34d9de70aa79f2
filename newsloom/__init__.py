"""newsloom: a Spark-native article ingestion and analytics engine.

Raw RSS documents, article pages and topic messages move through Bronze
(landed article records), Silver (cleaned, stamped) and Gold (typed, one row
per id on insert) layers. Staging, marts, dashboard cards, data-quality checks
and operational reports are computed from Gold. Every step is a
``DataFrame -> DataFrame`` transform, shared by batch jobs and Structured
Streaming jobs.
"""

__version__ = "0.1.0"
