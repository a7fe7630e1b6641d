"""Column expressions for raw text: line ends, trimming, splitting, numbers.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and filters written on top of it still push down.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with code point U+0000 to U+0020: what "trim" removes on the JVM
# (String.trim), as opposed to Spark SQL's trim, which removes only spaces.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# A decimal number: optional sign, digits with an optional fraction, or a
# bare fraction.  No exponent, no NaN or infinity, no decimal comma.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# An optional minus sign and digits.
INTEGER_PATTERN = r"^-?[0-9]+$"

# Unsigned digits.
DIGITS_PATTERN = r"^[0-9]+$"

# One field of a comma-separated line: a quoted field (doubled quotes inside)
# or a run of non-commas, each introduced by a comma.  Lines are matched with
# one comma put in front, so the first field is introduced the same way and
# no match is ever empty (an empty match would make the search skip a field).
# The quantifiers never give back what they took, so a line of any length needs
# no stack.
CSV_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_cr(c: Column | str) -> Column:
    """Remove one carriage return at the very end of the text."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def trim_control(c: Column | str) -> Column:
    """Remove leading and trailing characters with code point <= U+0020."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def single_spaced(c: Column | str) -> Column:
    """Each run of characters with code point <= U+0020 as one space, none at the ends."""
    return F.trim(F.regexp_replace(_col(c), r"[\x00-\x20]+", " "))


def trim_whitespace(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_float(c: Column | str, trim: bool = True) -> Column:
    """Decimal text rounded to the nearest FLOAT; null for anything else."""
    text = trim_whitespace(c) if trim else _col(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("float"))


def parse_int_truncating(c: Column | str) -> Column:
    """Trimmed decimal text truncated toward zero to INT.

    Null for text that is not a decimal number or falls outside INT range,
    so ``'12.0'`` gives 12 and ``'NaN'`` gives null.
    """
    text = trim_whitespace(c)
    sign = F.when(text.startswith("-"), "-").otherwise("")
    whole = F.concat(sign, F.lit("0"), F.regexp_extract(text, r"^[+-]?([0-9]*)", 1))
    return F.when(text.rlike(DECIMAL_PATTERN), whole.try_cast("int"))


def parse_int_strict(c: Column | str) -> Column:
    """An optional minus sign and digits within INT range, else null."""
    text = _col(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_digits(c: Column | str, trim: bool = True) -> Column:
    """Unsigned digits (after trimming) as INT, else null."""
    text = trim_whitespace(c) if trim else _col(c)
    return F.when(text.rlike(DIGITS_PATTERN), text.try_cast("int"))


def csv_fields(c: Column | str) -> Column:
    """Split a line at commas, honouring double-quoted fields.

    A field opening with a double quote runs to its closing quote, and a
    doubled quote inside stands for one quote.  Trailing empty fields are
    dropped, so ``'a,b,,'`` gives ``['a', 'b']`` and an empty line gives
    ``[]``.
    """
    raw = csv_tokens(c)
    unquoted = F.transform(
        raw,
        lambda f: F.when(f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
                         F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')))
        .otherwise(f))
    return drop_trailing_empty(unquoted)


def csv_tokens(c: Column | str) -> Column:
    """Raw comma-separated tokens of a line, quotes still on quoted fields."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(c)), F.lit(CSV_FIELD_PATTERN), 1)


def csv_field_count(tokens: Column) -> Column:
    """Number of fields of a token array once trailing empty fields are dropped."""
    filled = F.transform(F.reverse(tokens), lambda t: ~t.isin("", '""'))
    last = F.array_position(filled, True)
    return F.when(last == 0, F.lit(0)).otherwise(F.size(tokens) - last + 1).cast("int")


def unquote(f: Column) -> Column:
    """A CSV field without its surrounding quotes, doubled quotes undone."""
    return (F.when(f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
                   F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')))
            .otherwise(f))


def csv_field(tokens: Column, position: int) -> Column:
    """The unquoted 1-based field of a token array, null past its end."""
    return unquote(F.get(tokens, position - 1))


def computed_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row, as a one-row generator.

    Filters written after a projection are pushed below it with the
    projected expressions inlined, so an expensive parse referenced by
    several derived columns would run once per reference.  A generator is
    a boundary such filters do not cross; exploding a one-element array
    costs next to nothing.  Use it as ``select(..., computed_once(e).alias(n))``.
    """
    return F.explode(F.array(expr))


def drop_trailing_empty(arr: Column) -> Column:
    """Remove the empty strings at the end of a string array."""
    flags = F.transform(F.reverse(arr), lambda f: f != "")
    first_kept = F.array_position(flags, True)
    keep = F.when(first_kept == 0, F.lit(0)).otherwise(F.size(arr) - first_kept + 1)
    return F.slice(arr, F.lit(1), keep)
