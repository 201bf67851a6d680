"""Build patient cohorts and run studies on raw medical claims with Spark."""

__version__ = "0.1.0"
