"""Retail analytics on PySpark: validated loads, exact monetary arithmetic and sales reporting."""

from tillbook.session import build_session
from tillbook.sources.store import Store
from tillbook.sources.tables import Tables

__all__ = ["Store", "Tables", "build_session"]
