"""String cleaning and parsing for names, headers and delimited lines."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyfield.functions.expressions import literal

# Unicode whitespace, as a regex character class and as literal characters.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace. ``trim`` would leave tabs and non-breaking spaces."""
    return f"btrim({text}, {literal(WHITESPACE_CHARS)})"


def zero_pad(code: str, width: int) -> str:
    """Zero-pad a number to at least ``width`` characters. Unlike ``lpad``, this never truncates."""
    return f"IF({code} IS NULL, NULL, format_string('%0{width}d', {code}))"


def slugify(header: str) -> str:
    """Convert a header to lowercase ASCII words joined by underscores."""
    unaccented = f"translate(lower({header}), 'áéíóúñ', 'aeioun')"
    return f"btrim(regexp_replace({unaccented}, '[^a-z0-9]+', '_'), '_')"


def _normalize_nfd(names: pd.Series) -> pd.Series:
    return names.str.normalize("NFD")


def normalize_name(name: str) -> Column:
    """Uppercase a name, strip accents and collapse punctuation and whitespace. Null becomes an empty string.

    Spark has no Unicode normalization, so that step runs in a pandas UDF. Call this after aggregating by
    the raw name so that the UDF processes each distinct spelling only once.
    """
    decomposed = F.pandas_udf(_normalize_nfd, StringType())(
        F.expr(f"coalesce({name}, '')")
    )
    unaccented = F.regexp_replace(decomposed, r"\p{Mn}", "")
    return F.trim(
        F.upper(F.regexp_replace(unaccented, rf"[-,._{WHITESPACE_PATTERN}]+", " "))
    )


def remove_quoted_text(line: str) -> str:
    """Remove double-quoted substrings from ``line``. An unclosed quote extends to the end of the line."""
    return f"""regexp_replace({line}, '"[^"]*+"?', '')"""


def split_fields(line: str, delimiter: str) -> str:
    """Split a line into fields on ``delimiter``, a single punctuation character that may vary by row.

    A field that starts with a double quote may contain delimiters and doubled (escaped) quotes. An unclosed quote
    extends to the end of the line. Nearly all lines have no quotes and take a fast path using a plain split.
    """
    escaped_delimiter = rf"concat('\\', {delimiter})"
    field_pattern = f"""concat({escaped_delimiter}, '((?:"[^"]*+"?)*+[^', {escaped_delimiter}, ']*+)')"""
    quoted_prefix_pattern = r"""r'\A"((?:[^"]++|"")*+)"?'"""
    quoted_content = (
        f"""replace(regexp_extract(field, {quoted_prefix_pattern}, 1), '""', '"')"""
    )
    unquoted_field = f"""IF(startswith(field, '"'), concat({quoted_content}, regexp_replace(field, {quoted_prefix_pattern}, '')), field)"""
    quote_aware_split = f"transform(regexp_extract_all(concat({delimiter}, {line}), {field_pattern}, 1), field -> {unquoted_field})"
    return f"""IF(contains({line}, '"'), {quote_aware_split}, split({line}, {escaped_delimiter}))"""


def pack_hex(text: str) -> str:
    """Losslessly encode a string as binary, preserving equality and halving the size of lowercase hashes and addresses."""
    is_hex = rf"{text} RLIKE r'\A0x[0-9a-f]++\z' AND octet_length({text}) % 2 = 0"
    return f"IF({is_hex}, concat(X'00', unhex(substr({text}, 3))), concat(X'01', binary({text})))"


def unpack_hex(packed: str) -> str:
    """Decode the output of :func:`pack_hex` back to the original string."""
    payload = f"substr({packed}, 2)"
    return f"IF(substr({packed}, 1, 1) = X'00', concat('0x', lower(hex({payload}))), string({payload}))"
