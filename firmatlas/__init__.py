"""Spark jobs that turn monthly business-registry dumps into a validated, geocoded company table."""

from firmatlas.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
