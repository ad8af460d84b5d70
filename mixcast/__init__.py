"""mixcast: marketing-mix modelling for whole panels of planning units on Apache Spark.

Every operator is a ``DataFrame -> DataFrame`` function that works on all units
(series) of a panel at once: ingest and quality checks, carry-over and saturation
features, per-unit linear models, attribution, budget allocation and what-if
scoring.  Jobs that read the standard tables live in :mod:`mixcast.plans`.
"""

__version__ = "0.1.0"
