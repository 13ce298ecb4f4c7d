"""Spark MLlib models that impute missing report values and rank the backlog."""
