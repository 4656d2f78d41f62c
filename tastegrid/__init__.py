"""Collaborative filtering on Spark: load ratings, factorise them, score, evaluate and recommend."""

__version__ = "0.1.0"
