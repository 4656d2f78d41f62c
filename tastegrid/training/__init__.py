"""Trainers that take a ratings DataFrame and return a `FactorModel` whose vectors stay distributed."""
