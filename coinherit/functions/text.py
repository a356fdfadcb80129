"""Column expressions for line-oriented text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace, the same characters that \s matches in Java. Non-breaking spaces are not included.
WHITE_SPACE = " \t\r\n\v\f"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_carriage_return(col_name: str) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending from the named column."""
    return F.expr(
        rf"if(endswith({col_name}, '\r'), left({col_name}, length({col_name}) - 1), {col_name})"
    )


def split_on_whitespace(text: Column | str) -> Column:
    """Split text into an array of whitespace-delimited tokens."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def parse_unsigned_int(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint, returning null for any other input."""
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def codes(text: Column | str) -> Column:
    """Parse a user-entered comma-separated list, such as `'CHB, CHS'`, into an array of distinct codes."""
    tokens = F.split(F.replace(text, F.lit("'")), ",")
    return F.array_distinct(F.array_remove(F.transform(tokens, strip), ""))


def parse_codes(text: str) -> list[str]:
    """Parse a Python string into distinct codes, using the same rules as `codes`."""
    tokens = (token.strip(WHITE_SPACE) for token in text.replace("'", "").split(","))
    return list(dict.fromkeys(filter(None, tokens)))


def null_to_dot(col_name: str) -> Column:
    """Replace nulls in the named column with `.`, the missing-value marker in VCF files and LD reports."""
    return F.expr(f"coalesce({col_name}, '.') AS {col_name}")
