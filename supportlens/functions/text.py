"""Label clean-up for free-form platform labels (status, tags, part types)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_label(label: Column | str) -> Column:
    """Surrounding white space removed and lower-cased; NULL stays NULL."""
    label = F.col(label) if isinstance(label, str) else label
    return F.lower(F.regexp_replace(label, r"^\s+|\s+$", ""))


def normalised_tag_set(tags: Column | str) -> Column:
    """Distinct normalised tags of a chat; NULL and empty elements dropped.

    A NULL list gives NULL, which ``explode`` turns into no rows.
    """
    tags = F.col(tags) if isinstance(tags, str) else tags
    cleaned = F.transform(tags, normalise_label)
    return F.array_distinct(F.filter(cleaned, lambda t: t.isNotNull() & (t != F.lit(""))))
