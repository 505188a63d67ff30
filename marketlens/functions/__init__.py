"""Column expressions: zone-free time arithmetic, mark labels and JSON payload fields."""

from marketlens.functions import marks, payload, timefn

__all__ = ["marks", "payload", "timefn"]
