"""Parsing of delimited text and JSON into typed columns, strictly.

Every parser returns typed columns plus a validity flag, so a job can route the
rows that do not parse to a quarantine output instead of failing or silently
turning them into nulls.  All checks are built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Optional sign and base-10 digits.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
# Optional sign, digits with an optional fractional part, optional exponent.
DECIMAL_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# The one accepted date-time layout: yyyy-MM-dd HH:mm:ss.
DATETIME_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATETIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_c(c), r"^\s+|\s+$", "")


def field(parts: Column, i: int) -> Column:
    """1-based field of a split array, null when absent."""
    return F.try_element_at(parts, F.lit(i))


def strict_long(text) -> Column:
    """A base-10 64-bit integer, or null when the text is anything else."""
    t = _c(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def strict_double(text) -> Column:
    """A plain decimal number (no NaN, infinity or type suffix), or null."""
    t = _c(text)
    value = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_TEXT) & (F.abs(value) < float("inf")), value)


def strict_datetime(text) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` naming a real UTC calendar time, or null.

    The text is read as UTC whatever the session time zone.
    """
    t = _c(text)
    utc = F.concat(t, F.lit("Z"))
    return F.when(t.rlike(DATETIME_TEXT),
                  F.try_to_timestamp(utc, F.lit(DATETIME_PATTERN + "X")))


# --- JSON ------------------------------------------------------------------------------

def json_value(text) -> Column:
    """The text parsed as exactly one JSON value (a variant), or null when it is anything else.

    The parser stops after the first complete value, so the text is parsed as the first element
    of an array that ends in a mark: text behind the value would move or hide the mark.  The mark is
    a hash of the text, so no text can hold its own.
    """
    mark = F.md5(_c(text))
    both = F.try_parse_json(F.concat(F.lit("["), _c(text), F.lit(',"'), mark, F.lit('"]')))
    return F.when(F.try_variant_get(both, "$[1]", "string") == mark, F.try_variant_get(both, "$[0]", "variant"))


def is_json_object(text, value: Column) -> Column:
    """True when ``text`` is exactly one JSON object (white space around it allowed).

    ``value`` is the text parsed by ``json_value``; a JSON value whose text starts with ``{`` is
    an object.
    """
    return value.isNotNull() & strip_ws(text).startswith("{")


def json_type(value: Column, field_name: str) -> Column:
    """The JSON type of an object field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, VOID, ..."""
    return F.schema_of_variant(F.try_variant_get(value, f"$.{field_name}", "variant"))


def json_string(value: Column, field_name: str) -> Column:
    """An object field when it is a JSON string, else null."""
    return F.when(json_type(value, field_name) == "STRING",
                  F.try_variant_get(value, f"$.{field_name}", "string"))


def json_int(value: Column, field_name: str) -> Column:
    """An object field as a 32-bit integer.

    A JSON integer keeps its value; a string of optional sign and digits is
    read as that integer; a number with a fraction or exponent is truncated
    toward zero; anything else, or a value outside the 32-bit range, is null.
    """
    kind = json_type(value, field_name)
    path = f"$.{field_name}"
    as_text = F.try_variant_get(value, path, "string")
    integral = F.try_variant_get(value, path, "bigint").try_cast("int")
    from_text = F.when(as_text.rlike(INTEGER_TEXT), as_text.try_cast("int"))
    from_decimal = F.regexp_extract(as_text, r"^(-?[0-9]+)", 1).try_cast("int")
    from_double = F.try_variant_get(value, path, "double").try_cast("int")
    return (F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), integral)
            .when(kind == "STRING", from_text)
            .when(kind.startswith("DECIMAL"), from_decimal)
            .when(kind.isin("DOUBLE", "FLOAT"), from_double))


def evaluate_once(df: DataFrame) -> DataFrame:
    """Pass every row through a one-element generator.

    The optimizer pushes a filter on a derived column down to the scan by
    copying the column's expression into the filter; for an expensive parse
    that means parsing each row once per reference.  Predicates on a
    generator's output cannot move below it, so a filter applied after this
    reads the computed columns instead.  The generator itself is a cheap,
    code-generated pass-through.
    """
    cols = df.columns
    return df.select(F.inline(F.array(F.struct(*cols))))


def parse_delimited(df: DataFrame, column: str, fields: list[tuple[str, str]],
                    sep: str = ",", trim: bool = True, keep: list[str] | None = None
                    ) -> DataFrame:
    """Typed fields by position from delimited text, with a ``valid`` flag.

    ``fields`` lists ``(name, type)`` for the leading fields; extra fields are
    ignored.  ``sep`` is a regular expression (``","`` or ``" "``).  A field
    that is missing, empty or not of its type makes the row invalid; integral
    and fractional types accept only plain decimal text.
    """
    parts = F.split(F.col(column), sep, -1)
    out = [F.col(c) for c in (keep or [])]
    checks = [F.col(column).isNotNull() & (F.size(parts) >= len(fields))]
    for i, (name, kind) in enumerate(fields, start=1):
        raw = field(parts, i)
        raw = strip_ws(raw) if trim else raw
        if kind in ("long", "bigint", "int", "integer", "short", "smallint"):
            val = strict_long(raw).try_cast(kind)
        elif kind in ("double", "float"):
            val = strict_double(raw).try_cast(kind)
        else:
            val = F.when(F.length(raw) > 0, raw.try_cast(kind))
        out.append(val.alias(name))
        checks.append(F.col(name).isNotNull())
    typed = df.select(*out, F.col(column))
    valid = checks[0]
    for c in checks[1:]:
        valid = valid & c
    return evaluate_once(typed.withColumn("valid", F.coalesce(valid, F.lit(False))))
