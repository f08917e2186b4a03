"""Parsing of the formatted text fields of a raw listing export.

The rules deliberately mirror how the catalogue has always been cleaned: strip
every character that is not an ASCII digit (or dot, for decimals) and read what
is left. Signs, exponents and units are lost, so ``-5`` reads as 5, ``1e3`` as 13
and ``Rs. 499`` as 0.499. Text that does not leave a number behind gives null;
the functions never fail a job (``try_cast`` rather than ``cast``, so the rules
hold under ANSI mode).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property (includes the no-break space).
UNICODE_WHITESPACE = (
    "\\x{0009}-\\x{000D}\\x{0020}\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c) -> Column:
    """Digits-and-dots rule: keep ASCII digits and '.', read the rest as a 32-bit float."""
    return F.regexp_replace(_col(c), "[^0-9.]", "").try_cast("float")


def parse_price(c) -> Column:
    """Parse a formatted price such as ``₹1,39,900`` or ``₹1,099.00`` to a float."""
    return parse_decimal(c)


def parse_percent(c) -> Column:
    """Parse a discount such as ``64%`` or ``64 %`` to 64.0 (not 0.64)."""
    return parse_decimal(c)


def parse_rating(c) -> Column:
    """Parse a rating such as ``4.2``; there is no range check."""
    return parse_decimal(c)


def parse_count(c) -> Column:
    """Digits-only rule: keep ASCII digits and read a 32-bit integer (null above 2147483647)."""
    return F.regexp_replace(_col(c), "[^0-9]", "").try_cast("int")


def split_category(c) -> Column:
    """Split a pipe-separated category path, keeping order and empty segments."""
    return F.split(_col(c), r"\|", -1)


def is_blank(c) -> Column:
    """True for a non-null value that is empty or only Unicode whitespace."""
    return _col(c).isNotNull() & _col(c).rlike(f"^[{UNICODE_WHITESPACE}]*$")
