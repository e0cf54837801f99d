"""Audience overlap between forum communities, on Spark."""

from coaudience.operators.overlap import community_overlap
from coaudience.sources.json_lines import read_comments

__all__ = ["community_overlap", "read_comments"]
