"""Spark jobs for cycle-by-cycle telemetry of gas wells on plunger lift.

The package extracts and merges new cycles, cleans them into ordered per-well
training examples, scores and fits next-cycle value models, searches controller
settings per well, and monitors training, all as DataFrame jobs over the whole
fleet at once.
"""

__all__ = ["schema"]
