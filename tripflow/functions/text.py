"""Text columns: labels, codes, replacements, descriptions and surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.time import format_time


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Payment type codes and their descriptions.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}


def payment_description(c) -> Column:
    """Description of a payment type code; any other code, NULL included, gives NULL."""
    col = _col(c)
    out = None
    for code, text in PAYMENT_TYPES.items():
        out = F.when(col == code, text) if out is None else out.when(col == code, text)
    return out


def label(cols, sep: str = " / ", nulls: str = "null", unknown: str = "Unknown") -> Column:
    """Join columns with ``sep``.

    ``nulls='null'`` makes the whole label NULL when a part is NULL (SQL ``||``);
    ``'empty'`` treats a NULL part as empty text; ``'unknown'`` replaces it by ``unknown``.
    """
    parts = [_col(c) for c in cols]
    if nulls == "null":
        pieces = []
        for i, p in enumerate(parts):
            if i:
                pieces.append(F.lit(sep))
            pieces.append(p)
        return F.concat(*pieces)
    fill = F.lit("") if nulls == "empty" else F.lit(unknown)
    return F.concat_ws(sep, *[F.coalesce(p, fill) for p in parts])


def replace_text(c, old: str, new: str) -> Column:
    """Replace every occurrence of the exact, case-sensitive substring ``old``."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def surrogate_key(*cols) -> Column:
    """Lower-case hex MD5 of the parts joined by ``-``; timestamps as ``yyyy-MM-dd HH:mm:ss``.

    A NULL part is treated as empty text.
    """
    parts = []
    for c in cols:
        parts.append(F.coalesce(_col(c).cast("string"), F.lit("")))
    return F.md5(F.concat_ws("-", *parts))


def trip_key(vendor, pickup) -> Column:
    """The trip id: MD5 of vendor, ``-`` and the pickup time text."""
    return F.md5(F.concat(_col(vendor).cast("string"), F.lit("-"), format_time(pickup)))


def base_code(c) -> Column:
    """Coded base id: n is the number after the first character.

    The prefix is ``s/`` when 7 divides n, else ``a/`` when 3 does, else ``e/``; then n in
    lower-case hexadecimal with at least three digits (padded, never cut).
    """
    n = F.substring(_col(c), 2, 1 << 20).try_cast("bigint")
    prefix = F.when(n % 7 == 0, "s/").when(n % 3 == 0, "a/").otherwise("e/")
    return F.when(n.isNotNull(), F.concat(prefix, F.format_string("%03x", n)))
