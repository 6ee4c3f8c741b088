"""Money expressions: exact decimal arithmetic and the till's text forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabspark.schemas import MONEY

# Characters the discount and amount parsers treat as white space: the
# Unicode White_Space set (tabs, line breaks, no-break and other spaces).
_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def line_total(quantity: Column | str, price: Column | str) -> Column:
    """quantity × price, exact: int × decimal(10,2) gives decimal(21,2)."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q * p


def format_money(amount: Column | str, sign: bool = False) -> Column:
    """Two decimals, a dot, no thousands separator, '-' when negative.

    With ``sign`` the lira sign is put in front: '₺1234.50', '₺-5.00'.
    """
    c = F.col(amount) if isinstance(amount, str) else amount
    text = c.cast("decimal(38,2)").cast("string")
    return F.concat(F.lit("₺"), text) if sign else text


def parse_discount(raw: Column | str) -> Column:
    """Read a discount typed at the till as an amount in decimal(10,2).

    Leading white space is skipped, the first comma (only) becomes a dot and
    the longest leading decimal number (optional sign and fraction) is taken,
    rounded half away from zero to cents. No number gives 0.00:
    '12,5' → 12.50, '1.234,56' → 1.23, '7abc' → 7.00, '%10' → 0.00.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    dotted = F.regexp_replace(c, r"^([^,]*),", "$1.")
    number = F.regexp_extract(
        dotted, r"^" + _WS + r"*([+-]?(?:[0-9]+(?:\.[0-9]{0,3})?|\.[0-9]{1,3}))", 1
    )
    # The third decimal settles the rounding; more would round twice.
    value = F.round(number.try_cast("decimal(38,10)"), 2).try_cast(MONEY)
    return F.coalesce(value, F.lit(0).cast(MONEY))


def parse_amount(raw: Column | str) -> Column:
    """Read an amount typed on the keypad: drop '₺', every comma becomes a dot,
    other characters (a minus too) are dropped, then the leading number is read.
    Nothing readable gives NULL, which the payment job treats as 'the rest'.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    cleaned = F.regexp_replace(F.regexp_replace(c, "₺", ""), ",", ".")
    cleaned = F.regexp_replace(cleaned, r"[^0-9.]", "")
    number = F.regexp_extract(cleaned, r"^([0-9]+(?:\.[0-9]{0,3})?|\.[0-9]{1,3})", 1)
    return F.round(number.try_cast("decimal(38,10)"), 2).try_cast(MONEY)
