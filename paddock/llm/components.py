"""Groups of linked items, as in paddock.operators.components."""

from paddock.operators.components import smallest_linked

__all__ = ["smallest_linked"]
