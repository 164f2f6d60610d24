"""Text clean-up and measure parsing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Unicode white space (the White_Space property): tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham
# space mark, en quad .. hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space, ideographic space.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
TRAILING_WHITE_SPACE = WHITE_SPACE_CLASS + r"+$"

# Accepted number text: optional sign, digits, optional fraction, optional
# exponent. Comma decimals, blanks, NaN and letters are rejected.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rtrim_white_space(c: Column | str) -> Column:
    """Remove trailing white space of any kind; leading and inner text stay."""
    return F.regexp_replace(_col(c), TRAILING_WHITE_SPACE, "")


def trim_white_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(
        _col(c), "^" + WHITE_SPACE_CLASS + "+|" + WHITE_SPACE_CLASS + "+$", ""
    )


def trim_all(df: DataFrame) -> DataFrame:
    """Right-trim every string column, removing fixed-width padding."""
    return df.select(
        *[
            rtrim_white_space(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def parse_quantity(c: Column | str) -> Column:
    """Text to bigint: spaces around are ignored, exponents are allowed, and
    the value must be whole (``12.0`` and ``1e+05`` pass, ``12.5`` does not).
    Anything else is NULL."""
    t = F.trim(_col(c))
    exact = t.try_cast("decimal(38,18)")
    return F.when(
        t.rlike(NUMBER_PATTERN) & (exact == F.floor(exact)), exact.try_cast("bigint")
    )


def parse_money(c: Column | str) -> Column:
    """Text to decimal(18,2), rounding half up to cents; unparseable is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("decimal(18,2)"))


def cast_measures(
    df: DataFrame, quantities: Iterable[str] = (), values: Iterable[str] = ()
) -> DataFrame:
    """Replace the named text columns by parsed quantities and money values."""
    q, v = set(quantities), set(values)
    return df.select(
        *[
            parse_quantity(name).alias(name) if name in q
            else parse_money(name).alias(name) if name in v
            else F.col(name)
            for name in df.columns
        ]
    )
