"""Format Python values as SQL literals."""

from __future__ import annotations

from datetime import datetime, timedelta


def text_literal(text: str | None) -> str:
    """Return an escaped SQL string literal, or NULL for `None`."""
    if text is None:
        return "NULL"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def time_literal(moment: datetime) -> str:
    """Return a TIMESTAMP_NTZ literal. `F.lit` would interpret the value in the system time zone."""
    return f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'"


def interval_literal(duration: timedelta) -> str:
    """Return an INTERVAL literal in seconds."""
    return f"INTERVAL '{duration.total_seconds():.6f}' SECOND"
