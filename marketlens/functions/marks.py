"""Mark labels.

A mark flags its trade when the label text starts with the character ``1``:
``1``, ``10`` and ``1x`` flag, while ``' 1'``, ``01``, ``21`` and null do
not.  Labels are compared as text, never cast to numbers or trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FLAG_PREFIX = "1"


def is_flagging(label: Column, prefix: str = FLAG_PREFIX) -> Column:
    """True when ``label`` starts with ``prefix``; false (not null) for a null label."""
    return F.coalesce(label.startswith(prefix), F.lit(False))
