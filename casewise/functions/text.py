"""Text cleaning shared by staging and reconciliation."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewise import config

# Leading and trailing Unicode space separators (space, no-break space, ...);
# tabs and line breaks are not space separators and stay.
_EDGE_SPACES = r"^\p{Zs}+|\p{Zs}+\z"


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing Unicode space separators."""
    return F.regexp_replace(c, _EDGE_SPACES, "")


def blank_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def normalize_borough(c: Column, aliases: dict[str, str] | None = None,
                      default: str = config.UNSPECIFIED_BOROUGH) -> Column:
    """Map a free-text borough onto its canonical name, else ``default``."""
    mapping = aliases or config.BOROUGH_ALIASES
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.coalesce(F.try_element_at(lookup, F.upper(trim_spaces(c))), F.lit(default))


def zip5(c: Column) -> Column:
    """The first five characters when the trimmed text starts with five digits."""
    t = trim_spaces(c)
    return F.when(t.rlike("^[0-9]{5}"), F.substring(t, 1, 5))
