"""Models trained with Spark ML on filings and disclosure texts."""
