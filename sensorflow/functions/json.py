"""Column expressions for JSON text: object checks, batch bodies, messages.

Parsing is done by Spark's JSON reader (``from_json``) inside the plan; a
hidden corrupt-record field tells apart text that is one JSON object from
anything else (cut-off text, arrays, bare words, numbers, null) in the same
single parse that extracts the values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import RAW_READING, READING_KEYS

CORRUPT = "_corrupt_record"
_CORRUPT_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"}

_STARTS_AS_OBJECT = r"^\s*\{"
_ENDS_AS_ARRAY = r"\]\s*$"
_ONLY_CORRUPT = T.StructType([T.StructField(CORRUPT, T.StringType(), True)])


def with_corrupt_field(schema: T.StructType) -> T.StructType:
    """The schema plus a text field that receives malformed input."""
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType(), True)])


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """An expression over a value that is worked out once, however often the expression names it."""
    return F.transform(F.array(value), use)[0]


def parse_object(text: Column, schema: T.StructType) -> Column:
    """Parse text as one JSON object; the struct keeps the corrupt-record field."""
    return F.from_json(text, with_corrupt_field(schema), _CORRUPT_OPTIONS)


def is_object_parse(parsed: Column, text: Column) -> Column:
    """True when ``parsed`` (from :func:`parse_object`) came from one JSON object.

    A value of the wrong type inside a valid object also fills the corrupt
    field; such text is re-checked with a schema that has no typed fields, so
    it still counts as an object.  The re-check only runs for flagged text.
    """
    plain = F.from_json(text, _ONLY_CORRUPT, _CORRUPT_OPTIONS)
    return F.coalesce(
        text.rlike(_STARTS_AS_OBJECT)
        & is_valid_json(text)
        & once(parsed, lambda p: p.isNotNull() & F.when(p[CORRUPT].isNull(), F.lit(True)).otherwise(plain[CORRUPT].isNull())),
        F.lit(False),
    )


def is_valid_json(text: Column) -> Column:
    """True when the text is one complete JSON value and nothing else.

    Spark's parser stops after the first value.  With the text as a member of an
    object, followed by another member, anything left over breaks that object.
    """
    framed = F.from_json(F.concat(F.lit('{"v":'), text, F.lit(',"z9":0}')), "map<string,string>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    whole = once(framed, lambda f: (F.size(f) == 2) & (F.try_element_at(f, F.lit("z9")) == "0"))
    return F.coalesce(whole, F.lit(False))


# A string, or a number outside strings, which follows the first alternative's failure.
_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_STRING_OR_NUMBER = _STRING + "|(-?[0-9][0-9.eE+-]*+)"
_NESTED = r"^\s*[{\[]"


def numbers_as_text(text: Column) -> Column:
    """JSON text with every number made a string, so that parsing keeps it as it was written (``70.50``)."""
    return F.regexp_replace(text, _STRING_OR_NUMBER, '"$1$2"')


def as_written(quoted: Column, plain: Column, keys: Sequence[str] = READING_KEYS) -> Column:
    """The values of an object from its parse with ``numbers_as_text``; nested ones, whose text that changes, from a plain parse."""
    return F.struct(*[F.when(quoted[k].rlike(_NESTED), plain[k]).otherwise(quoted[k]).alias(k) for k in keys])


# Objects whose members are strings without escapes, true, false or null.  They are sure to be valid and to come out of
# a parse as they were written.  Sizes are bounded, since the parser refuses names and texts that are far longer.
_SPACE = r"[ \t\r\n]*+"
_PLAIN_STRING = r'"[^"\\\x00-\x1F]{0,9999}+"'
_MEMBER = f"{_SPACE}{_PLAIN_STRING}{_SPACE}:{_SPACE}(?:{_PLAIN_STRING}|true|false|null){_SPACE}"
_OBJECT = rf"{_SPACE}\{{{_MEMBER}(?:,{_MEMBER})*+\}}{_SPACE}"


def is_plain_object(text: Column) -> Column:
    """True for one JSON object of plain strings and words, which needs no further checks; other objects may be valid too."""
    return text.rlike(rf"\A{_OBJECT}\z")


def is_plain_array(text: Column) -> Column:
    """True for one JSON array of such objects."""
    return text.rlike(rf"\A{_SPACE}\[{_OBJECT}(?:,{_OBJECT})*+\]{_SPACE}\z")


def string_member(text: Column, key: str) -> Column:
    """An object's member if it is a JSON string, else null.

    Every string in the text gets a letter in front before the parse; other values have none.
    """
    marked = F.regexp_replace(text, _STRING, '"s$1"')
    value = F.from_json(marked, T.StructType([T.StructField(f"s{key}", T.StringType())]))[f"s{key}"]
    return once(value, lambda v: F.when(v.startswith("s"), F.substring(v, 2, 1 << 30)))


def array_elements(body: Column) -> Column:
    """The elements of a JSON array body as text, or null if it is not one array."""
    arr = F.from_json(body, T.ArrayType(T.StringType()))
    return F.when(is_plain_array(body) | (body.rlike(_ENDS_AS_ARRAY) & is_valid_json(body)), arr)


def reading_elements(body: Column) -> Column:
    """Readings of a batch body: ``array<struct<ok, reading>>`` or null.

    A body that is one JSON array gives one entry per element; ``ok`` is
    true for elements that are JSON objects, whose nine reading keys are
    read as text (a JSON string unchanged, another value as its JSON text,
    missing or null keys null, extra keys ignored).  Other bodies give null.
    Arrays of objects take a single typed parse; an array holding anything
    else falls back to parsing element by element.
    """
    simple = F.transform(F.from_json(body, T.ArrayType(RAW_READING)), lambda r: F.struct(F.lit(True).alias("ok"), r.alias("reading")))
    typed, plain = (F.from_json(text, T.ArrayType(RAW_READING)) for text in (numbers_as_text(body), body))
    fast = F.transform(typed, lambda r, i: F.struct(
        r.isNotNull().alias("ok"), F.when(r.isNotNull(), as_written(r, F.get(plain, i))).alias("reading")))
    texts, plain_texts = (F.from_json(text, T.ArrayType(T.StringType())) for text in (numbers_as_text(body), body))
    slow = F.transform(texts, lambda e, i: F.struct(
        F.coalesce(e.rlike(_STARTS_AS_OBJECT), F.lit(False)).alias("ok"),
        as_written(F.from_json(e, RAW_READING), F.from_json(F.get(plain_texts, i), RAW_READING)).alias("reading")))
    return F.when(is_plain_array(body), simple).when(body.rlike(_ENDS_AS_ARRAY) & is_valid_json(body), F.coalesce(fast, slow))
