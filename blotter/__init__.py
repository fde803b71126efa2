"""A star-schema warehouse and analytics for incident reports, built on PySpark."""
