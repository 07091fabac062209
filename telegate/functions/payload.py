"""Column expressions that read message bodies: UTF-8, JSON objects and fields.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen on the executors; no Python runs per row.

Parsing follows RFC 8259 strictly: the whole body must be one JSON object, with
only white space around it. Spark's ``try_parse_json`` stops after the first
complete value and ignores whatever follows it, so the body is parsed wrapped as
``[body]`` and must yield exactly one element. Junk after the object that starts
with ``]`` would still close that array early; such a body is also parsed wrapped
as ``{"k":body}``, where the same junk cannot pass. The second parse only runs for
bodies that contain a ``]`` at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that spells a decimal number: sign, digits, fraction, exponent; no spaces.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Text that spells a non-finite double in any letter case, with an optional sign.
NON_FINITE_TEXT = r"(?i)^[+-]?(nan|inf|infinity)\z"
# JSON white space before the opening brace of an object.
OBJECT_START = r"^[ \t\n\r]*\{"
# Text with a single opening brace, no ``]`` and a closing brace at its end.
FLAT_OBJECT = r"^[ \t\n\r]*\{[^{\]]*\}[ \t\n\r]*\z"
# The pieces of a JSON text: strings, punctuation, white space, and numbers or literals.
JSON_PIECE = r'(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"|[{}\[\]:,]|[ \t\n\r]++|[^ \t\n\r"{}\[\]:,]++'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def body_text(value: Column | str) -> Column:
    """The body decoded from UTF-8; null when the bytes are null or not valid UTF-8."""
    return F.try_validate_utf8(_col(value).cast("string"))


def is_utf8(value: Column | str) -> Column:
    """True for well-formed UTF-8 (empty bytes included), false otherwise, null for null."""
    v = _col(value)
    return F.when(v.isNotNull(), F.is_valid_utf8(v.cast("string")))


def repaired_text(value: Column | str) -> Column:
    """The body as text with each maximal invalid UTF-8 subsequence replaced by U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def parse_wrapped(text: Column | str) -> Column:
    """The body parsed as the one element of a JSON array (see the module notes)."""
    return F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit("]")))


def object_of_wrapped(wrapped: Column, text: Column | str) -> Column:
    """The body as a VARIANT object from ``parse_wrapped``, null unless the whole
    text is exactly one JSON object.

    Flat bodies, the usual case, are known by their text: without ``]`` the array ends with the
    body, and a second element that ends with a brace would need an opening one. Only other
    bodies are asked for a second element, as looking up what is absent is slow."""
    t = _col(text)
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    single = F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    starts_object = t.rlike(OBJECT_START)
    tail_ok = F.when(
        F.instr(t, "]") > 0,
        F.try_parse_json(F.concat(F.lit('{"k":'), t, F.lit("}"))).isNotNull(),
    ).otherwise(F.lit(True))
    return F.when(t.rlike(FLAT_OBJECT) | (first.isNotNull() & single & starts_object & tail_ok), first)


def parse_json_object(text: Column | str) -> Column:
    """The body as a VARIANT when it is exactly one JSON object, else null.

    One expression for ad-hoc use; ``telegate.operators.gate.parse_messages``
    evaluates the same steps so that the parse runs once per row."""
    return object_of_wrapped(parse_wrapped(text), text)


def json_path(key: str) -> str:
    """A VARIANT path selecting one top-level key, exactly as written."""
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def field(obj: Column | str, key: str) -> Column:
    """The VARIANT value of a top-level key: SQL null when the key is absent."""
    return F.try_variant_get(_col(obj), json_path(key), "variant")


def kind_of_schema(schema: Column) -> Column:
    """JSON type named by a ``schema_of_variant`` text; null for an absent value."""
    return (
        F.when(schema.isNull(), F.lit(None).cast("string"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def json_kind(v: Column) -> Column:
    """JSON type of a VARIANT value: string, number, boolean, null, array or object."""
    return kind_of_schema(F.schema_of_variant(v))


def variant_text(v: Column) -> Column:
    """The scalar as text: a string's characters, a number's digits."""
    return F.try_variant_get(v, "$", "string")


def written_value(body: Column, key: str) -> Column:
    """The JSON text of a top-level key's value exactly as ``body`` spells it.

    ``body`` must be one JSON object. A parsed value has lost its spelling (``7.10``, ``1e2``,
    inner white space), so the pieces of the text are walked through. Meant for few rows:
    guard it with ``when``. With duplicate keys the last value is given.
    """
    start = F.struct(
        F.lit(0).alias("depth"), F.lit("").alias("name"), F.lit(None).cast("string").alias("open"),
        F.lit(None).cast("string").alias("found"),
    )

    def step(state: Column, piece: Column) -> Column:
        top = state["depth"] == 1
        ends = top & piece.isin(",", "}")
        named = F.try_variant_get(F.try_parse_json(state["name"]), "$", "string") == F.lit(key)
        return F.struct(
            (state["depth"] + F.when(piece.isin("{", "["), 1).when(piece.isin("}", "]"), -1).otherwise(0)).alias("depth"),
            F.when(top & piece.startswith('"'), piece).otherwise(state["name"]).alias("name"),
            F.when(ends, F.lit(None)).when(state["open"].isNotNull(), F.concat(state["open"], piece))
            .when(top & (piece == ":") & named, F.lit("")).alias("open"),
            F.when(ends, F.coalesce(state["open"], state["found"])).otherwise(state["found"]).alias("found"),
        )

    pieces = F.regexp_extract_all(body, F.lit(JSON_PIECE), F.lit(0))
    return F.trim(F.aggregate(pieces, start, step)["found"], F.lit(" \t\n\r"))


def value_or_default(
    v: Column, written: Column, default: str = "UNKNOWN", kind: Column | None = None, text: Column | None = None
) -> Column:
    """Lookup with a default for an absent key; JSON null stays null.

    A JSON string gives its characters unchanged; any other value gives ``written``, its
    JSON text, so the number 7.10 gives ``'7.10'``. ``kind`` and ``text`` may be passed
    when already computed.
    """
    kind = json_kind(v) if kind is None else kind
    text = variant_text(v) if text is None else text
    return (
        F.when(v.isNull(), F.lit(default))
        .when(kind == "null", F.lit(None).cast("string"))
        .when(kind == "string", text)
        .otherwise(written)
    )


def text_to_double(s: Column) -> Column:
    """Numeric text as a double, null unless it spells a number.

    Decimal text may carry a sign, fraction and exponent; numbers beyond the
    double range become infinite. ``nan``, ``inf`` and ``infinity`` are accepted in
    any case with an optional sign. White space, suffixes like ``25d`` and any
    other text give null.
    """
    lowered = F.lower(s)
    return (
        F.when(s.rlike(DECIMAL_TEXT), s.try_cast("double"))
        .when(
            s.rlike(NON_FINITE_TEXT),
            F.when(lowered.endswith("nan"), F.lit(float("nan")))
            .when(s.startswith("-"), F.lit(float("-inf")))
            .otherwise(F.lit(float("inf"))),
        )
    )


def lax_double(v: Column, kind: Column | None = None, text: Column | None = None) -> Column:
    """A VARIANT value coerced to double under lax rules, null when not numeric.

    JSON numbers as doubles, true as 1.0 and false as 0.0, numeric text as the
    number it spells. JSON null, arrays, objects and other text give null.
    ``kind`` and ``text`` may be passed when already computed.
    """
    kind = json_kind(v) if kind is None else kind
    text = variant_text(v) if text is None else text
    return (
        F.when(kind.isin("number", "boolean"), F.try_variant_get(v, "$", "double"))
        .when(kind == "string", text_to_double(text))
    )
