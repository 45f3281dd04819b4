"""Build nested search documents from relational tables with Spark, and keep them up to date."""
