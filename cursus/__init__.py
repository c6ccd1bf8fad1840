"""Load, validate, protect and analyse training-course data on Apache Spark."""

from cursus.clock import Clock
from cursus.session import build_session
from cursus.sources.warehouse import Warehouse

__all__ = ["Clock", "Warehouse", "build_session"]
