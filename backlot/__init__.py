"""Reporting, search, change processing and analytics for a film catalogue, built on Apache Spark."""

from backlot.session import build_session
from backlot.sources.catalogue import Catalogue

__all__ = ["Catalogue", "build_session"]
