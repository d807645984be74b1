"""Search suggestions, follow-graph analytics and feeds for a social site, built on PySpark."""

__version__ = "0.1.0"
