"""Intermediate tables on shared storage."""

from tillroll.workspace import stored

__all__ = ["stored"]
