"""Column expressions over JSON list cells (cast, crew, companies, genres).

Each cell is parsed once with ``from_json`` against a schema holding only the
fields a job reads; Spark's parser skips the rest. Text that is not a JSON
array (including truncated arrays, a bare object, or NULL) parses to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Element schemas for the JSON lists, reduced to the fields the jobs read.
CAST_ELEMENT = "struct<gender:int,id:bigint,name:string,order:int>"
CREW_ELEMENT = "struct<department:string,gender:int,id:bigint,job:string,name:string>"
NAMED_ELEMENT = "struct<name:string>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_one_array(c: Column) -> Column:
    """Whether text that starts with a JSON array holds nothing else, given that it ends with a bracket.

    A flat list has a single closing bracket, its last character. Other text is
    put into a list and into an object: whatever follows the array would have to
    end the one and to go on in the other.
    """
    in_list = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<string>")
    in_object = F.from_json(F.concat(F.lit('{"a":'), c, F.lit("}")), "struct<a:string>")
    return (F.instr(c, "]") == F.length(c)) | ((F.size(in_list) == 1) & in_object.getField("a").isNotNull())


def parse_array(c, element: str) -> Column:
    """Parse a JSON array cell into ``array<element>``; NULL unless it is a valid array.

    Elements that are no objects keep their place, without any field.
    """
    c = F.btrim(_col(c), F.lit(" \t\r\n"))
    # Only an array with other elements than objects fails the first parse and needs the second.
    mixed = F.transform(F.from_json(c, "array<string>"), lambda e: F.from_json(e, element))
    # The parser stops after the first value, so text behind the array has to be ruled out here.
    return F.when(c.startswith("[") & c.endswith("]") & is_one_array(c), F.coalesce(F.from_json(c, f"array<{element}>"), mixed))


def array_count(parsed: Column) -> Column:
    """Number of elements of a parsed array; NULL for an unparsable cell."""
    return F.when(parsed.isNotNull(), F.size(parsed))


def field_at(parsed: Column, index: int, field: str) -> Column:
    """``field`` of element ``index`` (0-based); NULL when the array is too short."""
    return F.get(parsed, index).getField(field)


def known_code(value: Column, missing: int = 0) -> Column:
    """A code with the 'unknown' value turned into NULL (gender 0 means unknown)."""
    return F.nullif(value, F.lit(missing))


def names(parsed: Column) -> Column:
    """The ``name`` field of every element, in array order."""
    return F.transform(parsed, lambda e: e.getField("name"))


def join_nonempty(values: Column, sep: str = "|") -> Column:
    """Join texts in order, adding ``sep`` only after non-empty text (NULL counts as empty).

    ``array_join`` would differ on leading empty names: ``['', 'C']`` gives ``'C'``
    here, as a running concatenation that skips the separator on an empty prefix.
    """
    return F.aggregate(
        values,
        F.lit(""),
        lambda acc, x: F.when(acc == "", F.coalesce(x, F.lit("")))
        .otherwise(F.concat(acc, F.lit(sep), F.coalesce(x, F.lit("")))),
    )
