"""Spark jobs for a lending network: loading, the lending desk, reports, audits and streaming views."""

from duecard.policy import Policy
from duecard.session import build_session
from duecard.sources.library import Library
from duecard.sources.warehouse import Warehouse, open_library

__all__ = ["Library", "Policy", "Warehouse", "build_session", "open_library"]
