"""Load, validate and analyse retail order lines with Apache Spark."""
