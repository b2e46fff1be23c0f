"""Every query's entry point by name (for the tests)."""

from __future__ import annotations

from ledgerlake.jobs import job, names

__all__ = ["job", "names"]
