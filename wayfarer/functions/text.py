"""String expressions: POI name decoding, strict number parsing, file-name tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent ("-1.5", "1.2e9", ".5").
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def percent_decode_once(c: Column) -> Column:
    """One pass of UTF-8 percent decoding in which '+' stays '+' and a '%'
    not followed by two hex digits stays a literal '%'.

    ``url_decode`` alone would turn '+' into a space and fail on '100%', so
    both are escaped first.
    """
    keep_plus = F.regexp_replace(c, r"\+", "%2B")
    keep_bare_percent = F.regexp_replace(keep_plus, r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.url_decode(keep_bare_percent)


def decode_poi_name(c: Column) -> Column:
    """Names arrive percent-encoded, some of them twice, with '_' for spaces."""
    return F.translate(percent_decode_once(percent_decode_once(c)), "_", " ")


def strip_space(c: Column) -> Column:
    """Remove surrounding white space of any kind (not just ' '), non-breaking spaces included."""
    return F.regexp_replace(c, r"^[\s\h]+|[\s\h]+\z", "")


def parse_decimal(c: Column) -> Column:
    """Text to double when it is exactly a decimal number, else null."""
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))


def parse_integer(c: Column) -> Column:
    """Text to long when it is an optionally signed integer, else null."""
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("long"))


def capture_or(c: Column, pattern: str, default: str) -> Column:
    """First capture group of ``pattern`` in ``c``, or ``default`` when the
    pattern does not match (an empty capture of a match stays empty)."""
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 1)).otherwise(F.lit(default))


def city_from_poi_file(src_file: Column) -> Column:
    """'POI-Arvel.csv' gives 'Arvel'; another file name gives 'Unknown'."""
    return capture_or(src_file, r"^POI-(.*)\.csv\z", "Unknown")


def city_from_route_file(src_file: Column) -> Column:
    """'costProfCat-ArvelPOI-all.csv' gives 'Arvel' (the shortest text between
    the two markers); a name without them gives 'Unknown'."""
    return capture_or(src_file, r"costProfCat-(.*?)POI-all", "Unknown")


def city_from_visit_file(src_file: Column) -> Column:
    """City of a visit file: drop '.csv', split on '-', take the second piece
    when there are three or more, else the last one. 'userVisits-Arvel-007.csv',
    'userVisits-Arvel.csv' and 'Arvel.csv' all give 'Arvel'."""
    parts = F.split(F.regexp_replace(src_file, r"\.csv$", ""), "-")
    return F.when(F.size(parts) >= 3, F.get(parts, 1)).otherwise(F.element_at(parts, -1))
