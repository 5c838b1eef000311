"""Rating prediction, model tuning and recommendations for movie rating logs, built on Spark."""

__version__ = "0.1.0"
