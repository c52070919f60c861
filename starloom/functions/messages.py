"""Message encoding and lenient, strict-JSON decoding, as built-in expressions.

Decoding parses every field as text first and converts afterwards:
``from_json`` would turn a quoted number such as ``"42"`` into NULL for an
integer field, silently erasing every customer's age.  A message is valid
only when its value is exactly one strict JSON object.  ``from_json`` alone
stops after the first complete value, so the text is parsed twice with two
wrappers: as the member of an object (``{"v": <text>}``) and as the element of
an array (``[<text>]`` of length 1).  Trailing text after the object cannot
satisfy both: the object wrapper needs ``}`` or ``,`` next, the array wrapper
``]`` or ``,``, and a ``,`` makes the array longer than one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..model import MESSAGE_FIELDS

# Strict JSON: no NaN or Infinity tokens, no single quotes, no comments.
STRICT_JSON = {
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
}

# A JSON number, or text holding one; Spark's casts also take forms like 1d and 0x1p3.
NUMBER = r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"


def _text_schema() -> T.StructType:
    inner = T.StructType([T.StructField(n, T.StringType()) for n, _ in MESSAGE_FIELDS])
    return T.StructType([T.StructField("v", inner), T.StructField("_corrupt", T.StringType())])


def message_validity(value: Column) -> tuple[Column, Column]:
    """(valid flag, parsed text struct) of a binary message value."""
    text = value.cast("string")
    parsed = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), _text_schema(),
                         STRICT_JSON)
    single = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    valid = (value.isNotNull() & F.coalesce(single, F.lit(False))
             & parsed["_corrupt"].isNull() & parsed["v"].isNotNull())
    return valid, parsed["v"]


def decode_messages(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid messages with the 50 declared fields typed.

    ``keep`` lists record columns carried through (default: key, topic,
    partition, offset, timestamp, and position if the records have one).  Invalid messages are dropped; use
    :func:`with_validity` to count them.
    """
    return decode_flagged(with_validity(records), keep)


def decode_flagged(flagged: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """:func:`decode_messages` over records already flagged by :func:`with_validity`."""
    if keep is None:
        keep = ["key", "topic", "partition", "offset", "timestamp", *[c for c in flagged.columns if c == "position"]]
    valid = flagged.where(F.col("_valid"))
    typed = [_typed(F.col("_msg")[n], t).alias(n) for n, t in MESSAGE_FIELDS]
    return valid.select(*keep, *typed)


def with_validity(records: DataFrame) -> DataFrame:
    valid, msg = message_validity(F.col("value"))
    return records.withColumn("_valid", valid).withColumn("_msg", msg)


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    return F.when(text.rlike(NUMBER), text.try_cast(dtype))


def encode_message(columns: list[str]) -> Column:
    """A UTF-8 JSON object of the given columns, NULLs written as explicit nulls."""
    return F.encode(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), "UTF-8")
