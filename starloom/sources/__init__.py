"""Typed source reads and warehouse sinks."""

from starloom.sources.catalog import SourceSet, scan
from starloom.sources.schemas import ROW_IDENTITY, SOURCE_SCHEMAS

__all__ = ["SourceSet", "scan", "ROW_IDENTITY", "SOURCE_SCHEMAS"]
