"""Row images of the change stream: arrays of ``(name, value)`` text pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_wins(image: Column) -> Column:
    """The pairs of ``image`` without earlier repeats of a name (the later pair wins),
    in their original order; pairs with a null name are dropped."""
    def rest(i):
        return F.slice(image, i + 2, F.greatest(F.size(image), F.lit(1)))

    return F.filter(
        image,
        lambda x, i: x["name"].isNotNull() & ~F.exists(rest(i), lambda y: y["name"] == x["name"]),
    )


def image_map(image: Column) -> Column:
    """``map<string,string>`` of an image; a repeated name keeps its later value."""
    return F.map_from_entries(last_wins(image))


def image_json(image: Column) -> Column:
    """A JSON object with one key per name and its value as a JSON string (null as JSON
    null); every value stays text.  An empty image gives ``{}``."""
    return F.to_json(image_map(image))


def image_value(image_as_map: Column, name: str) -> Column:
    """Value of column ``name`` in an image map; null when absent."""
    return F.try_element_at(image_as_map, F.lit(name))


def count_rows(row_changes: Column) -> Column:
    """Number of changed rows in an entry; 0 for an empty or null list."""
    return F.coalesce(F.size(row_changes), F.lit(0))
