"""Expressions for decoding, parsing and normalizing raw text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    encode,
    lit,
    make_valid_utf8,
    md5,
    nullif,
    regexp_replace,
    replace,
    translate,
    trim,
    when,
)

_DECIMAL_PATTERN = r"\A *-?(?:\d+(?:[.,]\d*)?|[.,]\d+) *\z"

# Windows-1252 matches Latin-1 except for these bytes, which encode dashes, curly quotes and similar characters.
_WINDOWS_1252_EXTRAS = {
    chr(byte): character
    for byte in range(0x80, 0xA0)
    if (character := bytes([byte]).decode("cp1252", errors="ignore"))
}


def parse_decimal(text: Column) -> Column:
    """Parse digits with an optional decimal comma or point as a double. Anything else, including ``NaN``, is null."""
    return when(
        text.rlike(_DECIMAL_PATTERN), replace(text, lit(","), lit(".")).cast("double")
    )


def latin1_to_windows_1252(text: Column) -> Column:
    """Reinterpret Latin-1-decoded text as Windows-1252.

    Spark decodes Windows-1252 only under a session-wide legacy setting, which a library can't rely on.
    """
    translated = translate(
        text, "".join(_WINDOWS_1252_EXTRAS), "".join(_WINDOWS_1252_EXTRAS.values())
    )
    return when(text.rlike(r"[\x80-\x9f]"), translated).otherwise(text)


def latin1_to_utf8(text: Column) -> Column:
    """Reinterpret Latin-1-decoded text as UTF-8. Invalid bytes become U+FFFD."""
    return make_valid_utf8(encode(text, "ISO-8859-1").cast("string"))


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def normalize_name(name: Column) -> Column:
    """Normalize a name so that comparisons ignore case, accents, Unicode form and extra whitespace."""
    return collate(trim(regexp_replace(name, r"\s+", " ")), "UNICODE_CI_AI")


def name_uuid(name: Column) -> Column:
    """Return the version 3 UUID of a name: its MD5 digest with the version and variant digits set."""
    return regexp_replace(
        md5(name), "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-3$3-8$4-$5"
    )
