"""Key expressions for unordered actor pairs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pair_id() -> Column:
    """Build a direction-independent key: ``actor1`` and ``actor2`` in code-point order, joined by a hyphen."""
    return F.expr("concat(least(actor1, actor2), '-', greatest(actor1, actor2))")


def ordered_actors() -> dict[str, Column]:
    """Return both actors in ascending order. Codes may contain hyphens, so they can't be parsed from the key."""
    return {
        "actor1": F.expr("least(actor1, actor2)"),
        "actor2": F.expr("greatest(actor1, actor2)"),
    }


def has_distinct_actors() -> Column:
    """Check whether an event has two distinct, non-empty actors."""
    return F.expr("actor1 <> '' AND actor2 <> '' AND actor1 <> actor2")
