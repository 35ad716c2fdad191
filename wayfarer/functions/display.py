"""Display helpers: theme colours and map labels."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed display colour of each POI theme (exact theme text to hex colour).
THEME_COLORS = {
    "Amusement": "#1f77b4",
    "Architectural": "#ff7f0e",
    "Beach": "#2ca02c",
    "Building": "#d62728",
    "Cultural": "#9467bd",
    "Education": "#8c564b",
    "Entertainment": "#e377c2",
    "Historical": "#7f7f7f",
    "Museum": "#bcbd22",
    "Palace": "#17becf",
    "Park": "#98df8a",
    "Precinct": "#ff9896",
    "Religion": "#c5b0d5",
    "Religious": "#c49c94",
    "Shopping": "#f7b6d2",
    "Sport": "#c7c7c7",
    "Structure": "#dbdb8d",
    "Transport": "#9edae5",
    "Zoo": "#393b79",
}


def map_values(c: Column, mapping: dict[str, str]) -> Column:
    """Recode ``c`` through a fixed dictionary; unknown or null keys give null."""
    literal_map = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.when(c.isNotNull(), F.try_element_at(literal_map, c))


def theme_color(theme: Column, mapping: dict[str, str] | None = None) -> Column:
    return map_values(theme, THEME_COLORS if mapping is None else mapping)


def poi_label(name: Column, theme: Column, freq: Column) -> Column:
    """HTML label of a map marker; null when the name or theme is null."""
    return F.concat(F.lit("<b>"), name, F.lit("</b><br>Theme: "), theme,
                    F.lit("<br>Visit Frequency: "), freq.cast("long").cast("string"))
