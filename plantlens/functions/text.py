"""Text normalisation of categories (locations, statuses)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# A private-use character marks word starts for initcap, which only splits on spaces.
_MARK = "\ue000"


def trim_space(col: Column) -> Column:
    return F.regexp_replace(col, _EDGE_SPACE, "")


def empty_to_null(col: Column) -> Column:
    return F.when(col != "", col)


def title_case(col: Column) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter, lower-case the rest.

    Unicode-aware: ``'étage nord'`` becomes ``'Étage Nord'`` and ``'zone_b'`` becomes
    ``'Zone_B'``. ``initcap`` starts words only after spaces, so a marker and a space
    are inserted after every non-letter, the text is title-cased, and the markers are
    removed again; all native string functions, no per-element lambda.
    """
    marked = F.regexp_replace(col, r"(\P{L})", "$1" + _MARK + " ")
    return F.replace(F.initcap(marked), F.lit(_MARK + " "), F.lit(""))


def normalize_location(col: Column) -> Column:
    """Trimmed, title-cased location; empty text becomes null."""
    return empty_to_null(title_case(trim_space(col)))


def normalize_status(col: Column) -> Column:
    """Trimmed, lower-cased status; empty text becomes null."""
    return empty_to_null(F.lower(trim_space(col)))
