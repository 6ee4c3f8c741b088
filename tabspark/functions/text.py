"""Text expressions: notes, ledger descriptions, names and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space, written out for the Java regex engine.
WHITE_SPACE = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

# Longest ledger description the ledger stores, and the cut form's length.
DESCRIPTION_LIMIT = 250
DESCRIPTION_CUT = 247

# Collation under which names compare equal ignoring case, accents and
# trailing spaces ('Ç' = 'c', 'İ' = 'i', but dotless 'ı' differs from 'i').
NAME_COLLATION = "UNICODE_CI_AI_RTRIM"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def normalize_note(raw: Column | str) -> Column:
    """Trim surrounding Unicode white space; an empty result becomes NULL."""
    trimmed = F.regexp_replace(
        _c(raw), "^" + WHITE_SPACE + "+|" + WHITE_SPACE + "+$", ""
    )
    return F.when(trimmed != "", trimmed)


def truncate_description(text: Column | str) -> Column:
    """Over 250 code points: the first 247 followed by '...'. Idempotent."""
    c = _c(text)
    return F.when(
        F.char_length(c) > DESCRIPTION_LIMIT,
        F.concat(F.substring(c, 1, DESCRIPTION_CUT), F.lit("...")),
    ).otherwise(c)


def name_key(name: Column | str) -> Column:
    """The name under a case-, accent- and trailing-space-insensitive collation,
    for grouping, joining and sorting names the way the till compares them."""
    return F.collate(_c(name), NAME_COLLATION)


# Display labels shown by the till, in Turkish as the venue sees them.
TABLE_STATE_LABELS = {"occupied": "Dolu", "bill_requested": "Hesap İstendi"}
TABLE_STATE_DEFAULT = "Boş"
ACTION_LABELS = {"cancel": "İPTAL", "discount": "İSKONTO"}
ACTION_DEFAULT = "EKLENDİ"
LEDGER_LABELS = {"debt": "Borç (Veresiye)"}
LEDGER_DEFAULT = "Tahsilat"
PAYMENT_METHOD_LABELS = {
    "cash": "Nakit",
    "credit_card": "Kredi Kartı",
    "meal_card": "Yemek Çeki",
    "veresiye": "Veresiye",
    "discount": "İskonto",
}


def _lookup(c: Column, mapping: dict[str, str], default: Column | str) -> Column:
    expr = None
    for key, value in mapping.items():
        expr = (F.when(c == key, F.lit(value)) if expr is None
                else expr.when(c == key, F.lit(value)))
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def table_state_label(status: Column | str) -> Column:
    return _lookup(_c(status), TABLE_STATE_LABELS, TABLE_STATE_DEFAULT)


def action_label(action: Column | str) -> Column:
    return _lookup(_c(action), ACTION_LABELS, ACTION_DEFAULT)


def ledger_label(kind: Column | str) -> Column:
    return _lookup(_c(kind), LEDGER_LABELS, LEDGER_DEFAULT)


def customer_label(name: Column | str, phone: Column | str) -> Column:
    """name + ' ' + (' - ' + phone when the phone is set), as the till shows it."""
    p = _c(phone)
    suffix = F.when(p.isNotNull() & (p != ""), F.concat(F.lit(" - "), p)).otherwise("")
    return F.concat(_c(name), F.lit(" "), suffix)


def method_label(method: Column | str) -> Column:
    """Readable payment method; unknown methods pass through unchanged."""
    c = _c(method)
    return _lookup(c, PAYMENT_METHOD_LABELS, c)


def payment_text(details: Column | str) -> Column:
    """'cash:50.00|veresiye:40.00' → 'Nakit (₺50.00), Veresiye (₺40.00)'; NULL → '-'."""
    parts = F.split(_c(details), r"\|")

    def one(part: Column) -> Column:
        pieces = F.split(part, ":", 2)
        method = pieces.getItem(0)
        amount = pieces.getItem(1).try_cast("decimal(38,2)").cast("string")
        return F.concat(method_label(method), F.lit(" (₺"), amount, F.lit(")"))

    return F.coalesce(F.array_join(F.transform(parts, one), ", "), F.lit("-"))
