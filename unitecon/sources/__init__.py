"""Typed access to the raw source tables."""

from unitecon.sources.loader import Sources, load_source
from unitecon.sources.schemas import SOURCE_SCHEMAS

__all__ = ["SOURCE_SCHEMAS", "Sources", "load_source"]
