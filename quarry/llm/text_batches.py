"""How many texts Spark hands to a Python worker at once: the limits of all text jobs."""

from quarry.functions.text_batches import limit_batches

__all__ = ["limit_batches"]
