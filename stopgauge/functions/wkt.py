"""Outlines from well-known text (WKT) in degrees, with built-in string functions only."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from stopgauge.functions.outlines import MIN_RING_VERTICES, MULTIPOLYGON_TYPE
from stopgauge.functions.parsing import parse_double


def from_wkt(text: str) -> Column:
    """The outline of a WKT POLYGON or MULTIPOLYGON, longitude first.

    Keyword case and white space do not matter. ``EMPTY`` gives an outline without parts. It is null
    unless every ring is closed, long enough and made of pairs of decimals that lie on the globe.
    """
    spaced = rf"upper(trim(regexp_replace(`{text}`, r'\s+', ' ')))"
    compact = f"regexp_replace({spaced}, ' ?([(),]) ?', '$1')"
    # The text between the outermost brackets. A bracket that is out of place ends up inside a
    # vertex when that text is split, and fails the vertex pattern.
    body = """CASE
        WHEN wkt LIKE 'MULTIPOLYGON(((%)))' THEN substring(wkt, 16, length(wkt) - 18)
        WHEN wkt LIKE 'POLYGON((%))' AND NOT contains(wkt, ')),((')
            THEN substring(wkt, 10, length(wkt) - 11)
    END"""
    number = parse_double.pattern
    vertex = rf"""if(pair RLIKE r'^{number} {number}\z', named_struct(
        'x', try_cast(substring_index(pair, ' ', 1) AS DOUBLE),
        'y', try_cast(substring_index(pair, ' ', -1) AS DOUBLE)), NULL)"""
    parts = f"""transform(split({body}, '[)][)],[(][(]'), part ->
        transform(split(part, '[)],[(]'), ring -> transform(split(ring, ','), pair -> {vertex})))"""
    usable = f"""forall(flatten(parts), ring -> size(ring) >= {MIN_RING_VERTICES}
        AND ring[0].x = element_at(ring, -1).x AND ring[0].y = element_at(ring, -1).y
        AND forall(ring, v -> abs(v.x) <= 180 AND abs(v.y) <= 90))"""
    return expr(f"""transform(array({compact}), wkt ->
        if(wkt IN ('POLYGON EMPTY', 'MULTIPOLYGON EMPTY'),
           cast(array() AS {MULTIPOLYGON_TYPE.simpleString()}),
           transform(array({parts}), parts -> if({usable}, parts, NULL))[0]))[0]""")
