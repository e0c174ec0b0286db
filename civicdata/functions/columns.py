"""Scalar column builders for the local text formats of the source systems.

Every function takes and returns :class:`pyspark.sql.Column` objects built from
Spark's own functions, so they stay inside whole-stage code generation and run
the same under ANSI mode: malformed input gives null (or 0 where stated) via
``try_*`` functions and regular-expression guards, never a failed task, unless
a function is asked to be strict.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicdata.functions.unicode_fold import folding_tables

ColumnOrName = Column | str

NANOS_PER_SECOND = 1_000_000_000
NANOS_PER_DAY = 86_400 * NANOS_PER_SECOND
_EPOCH = "1970-01-01 00:00:00"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --------------------------------------------------------------------------
# Labels, overrides and keys
# --------------------------------------------------------------------------

def label(c: ColumnOrName, value: str, yes: str, no: str) -> Column:
    """Two-way label: ``yes`` when ``c`` equals ``value`` exactly, else ``no`` (null included)."""
    return F.when(_col(c) == F.lit(value), F.lit(yes)).otherwise(F.lit(no))


def override(c: ColumnOrName, cond: Column, value) -> Column:
    """Replace ``c`` by ``value`` on rows where ``cond`` holds."""
    return F.when(cond, F.lit(value) if not isinstance(value, Column) else value).otherwise(_col(c))


def compose_key(*cols: ColumnOrName, sep: str | None = None) -> Column:
    """Concatenate parts into a key; any null part gives a null key.

    The source systems use no separator, which lets zone 1 section 23 collide
    with zone 12 section 3; pass ``sep`` to avoid that in new tables.
    """
    parts = [_col(c) for c in cols]
    if sep is None:
        return F.concat(*parts)
    with_sep = []
    for i, p in enumerate(parts):
        if i:
            with_sep.append(F.lit(sep))
        with_sep.append(p)
    return F.concat(*with_sep)


def cnpj_full(basico: ColumnOrName = "CNPJ_BASICO", ordem: ColumnOrName = "CNPJ_ORDEM",
              dv: ColumnOrName = "CNPJ_DV") -> Column:
    """Full 14-character tax id from its root, branch and check digits (null if any is null)."""
    return compose_key(basico, ordem, dv)


def strip_zeros(c: ColumnOrName) -> Column:
    """Remove leading zeros: ``'03018' -> '3018'``, ``'000' -> ''``; null stays null."""
    return F.regexp_replace(_col(c), r"^0+", "")


def company_root(c: ColumnOrName) -> Column:
    """First 8 characters of a tax id: the company root."""
    return F.substring(_col(c), 1, 8)


def digits_only(c: ColumnOrName) -> Column:
    """Drop every character that is not a digit (``'12.345.678/0001-90' -> '12345678000190'``)."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def ascii_key(c: ColumnOrName) -> Column:
    """Null as ``''``, NFKD-decomposed, then only ASCII letters and digits kept, case kept.

    ``'José D''Ávila 2º' -> 'JoseDAvila2o'``; ``'½' -> '12'``; ``'ßø' -> ''``.
    """
    src, dst, multi = folding_tables()
    s = F.coalesce(_col(c), F.lit(""))
    if multi:
        # Characters that fold to several letters are looked up one by one in
        # a literal map (a flat expression, whatever the size of the table),
        # only for values that contain one of them.
        table = F.create_map(*[F.lit(x) for ch, folded in multi for x in (ch, folded)])
        expanded = F.array_join(F.transform(F.split(s, ""), lambda ch: F.coalesce(F.try_element_at(table, ch), ch)),
                                "")
        s = F.when(s.rlike(character_class(ch for ch, _ in multi)), expanded).otherwise(s)
    s = F.translate(s, src, dst)
    return F.regexp_replace(s, r"[^A-Za-z0-9]", "")


def character_class(chars: Iterable[str]) -> str:
    """Regular expression for one of ``chars``, with neighbouring code points as ranges.

    Every character of a text is compared with the parts of a class one after
    another, so a few ranges cost much less than hundreds of single characters.
    """
    ranges: list[list[int]] = []
    for code in sorted({ord(ch) for ch in chars}):
        if ranges and code == ranges[-1][1] + 1:
            ranges[-1][1] = code
        else:
            ranges.append([code, code])
    ends = ("-".join(_regex_escape(chr(code)) for code in dict.fromkeys(ends)) for ends in ranges)
    return "[" + "".join(ends) + "]"


def _regex_escape(ch: str) -> str:
    return "\\" + ch if ch in r"\^-[]" else ch


def asset_url(c: ColumnOrName, base: str, replacements: Sequence[tuple[str, str]]) -> Column:
    """Apply literal replacements in order, then prefix ``base``."""
    out = _col(c)
    for old, new in replacements:
        out = F.replace(out, F.lit(old), F.lit(new))
    return F.concat(F.lit(base), out)


def clean_legal_name(c: ColumnOrName) -> Column:
    """Strip leading digits, dots and blanks, then upper-case (``'12.345.678 Loja 9' -> 'LOJA 9'``)."""
    return F.upper(F.regexp_replace(_col(c), r"^[0-9.\s]+", ""))


# --------------------------------------------------------------------------
# Numbers
# --------------------------------------------------------------------------

_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def integer_or_null(c: ColumnOrName) -> Column:
    """Integer text with an optional sign to a long; anything else (``'#NULO#'``, ``''``, ``'3.7'``) null."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER_TEXT), F.trim(c).try_cast("bigint"))


def nullable_int(c: ColumnOrName, strict: bool = False) -> Column:
    """Integer text to a long, allowing a zero fraction (``'3.0' -> 3``).

    Null stays null.  Other text gives null, or fails the query when ``strict``;
    a non-zero fraction always fails, as an integer column must not lose data.
    """
    c = _col(c)
    as_dec = F.trim(c).try_cast("decimal(38,10)")
    whole = as_dec.try_cast("bigint")
    has_fraction = as_dec.isNotNull() & (as_dec != whole.cast("decimal(38,10)"))
    bad = c.isNotNull() & as_dec.isNull() if strict else F.lit(False)
    return (
        F.when(has_fraction, F.raise_error(F.concat(F.lit("fractional value in integer column: "), c)))
        .when(bad, F.raise_error(F.concat(F.lit("not an integer: "), c)))
        .otherwise(whole)
    )


def int_or_zero(c: ColumnOrName) -> Column:
    """Number text truncated toward zero to a long; missing or malformed gives 0.

    ``'12.0' -> 12``, ``'-3.7' -> -3``, ``'1e3' -> 1000``, ``'NA' -> 0``.
    """
    return F.coalesce(_col(c).try_cast("decimal(38,10)").try_cast("bigint"), F.lit(0).cast("bigint"))


def parse_money(c: ColumnOrName, strict: bool = True) -> Column:
    """``'R$ 1.234,56' -> 1234.56`` as ``decimal(18,2)``; null stays null.

    Text that is not money fails the query when ``strict`` (else null).
    """
    c = _col(c)
    cleaned = F.trim(F.replace(F.replace(F.replace(c, F.lit("R$"), F.lit("")), F.lit("."), F.lit("")),
                               F.lit(","), F.lit(".")))
    value = cleaned.try_cast("decimal(18,2)")
    if not strict:
        return value
    return F.when(c.isNotNull() & value.isNull(),
                  F.raise_error(F.concat(F.lit("not a money amount: "), c))).otherwise(value)


def from_cents(c: ColumnOrName) -> Column:
    """Integer cents (text or number) to an exact ``decimal(18,2)`` amount; null or non-integer gives null."""
    c = _col(c)
    cents = F.when(c.cast("string").rlike(_INTEGER_TEXT), F.trim(c.cast("string")).try_cast("decimal(18,0)"))
    return (cents / F.lit(100)).cast("decimal(18,2)")


def parse_number(c: ColumnOrName, decimal: str = ".") -> Column:
    """Number text to double; with ``decimal=','`` thousands dots are dropped first."""
    c = _col(c)
    if decimal == ",":
        c = F.replace(F.replace(c, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.trim(c).try_cast("double")


# --------------------------------------------------------------------------
# Dates and times
# --------------------------------------------------------------------------

def _int(part: Column) -> Column:
    return part.try_cast("int")


def _ntz(y, mo, d, h=None, mi=None, s=None) -> Column:
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(
        y, mo, d,
        F.coalesce(h, zero) if h is not None else zero,
        F.coalesce(mi, zero) if mi is not None else zero,
        F.coalesce(s, zero) if s is not None else zero,
    )


# Values are validated with one regular expression and then cut with
# substring_index, which needs no regular expression per part.
_DAYFIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?)?$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _nth(c: Column, sep: str, n: int) -> Column:
    """The ``n``-th (0-based) ``sep``-separated field of ``c``."""
    return F.substring_index(F.substring_index(c, sep, n + 1), sep, -1)


def _dayfirst_fields(c: Column) -> tuple[Column, ...]:
    """``(y, M, d, h, m, s)`` of a validated ``d/M/yyyy[ H:m[:s]]`` value; absent time fields are null."""
    date = F.substring_index(c, " ", 1)
    has_time = F.instr(c, " ") > 0
    time = F.substring_index(c, " ", -1)
    has_seconds = has_time & (F.length(time) - F.length(F.replace(time, F.lit(":"), F.lit(""))) == 2)
    return (_int(_nth(date, "/", 2)), _int(_nth(date, "/", 1)), _int(_nth(date, "/", 0)),
            F.when(has_time, _int(_nth(time, ":", 0))), F.when(has_time, _int(_nth(time, ":", 1))),
            F.when(has_seconds, _int(_nth(time, ":", 2))))


def dayfirst_timestamp(c: ColumnOrName) -> Column:
    """Day-first ``d/M/yyyy[ H:m[:s]]`` or ``yyyy-MM-dd`` to a timestamp without zone.

    Midnight when no time is given; anything else, including impossible dates
    such as ``31/02/2024``, gives null.  No time zone is involved.
    """
    c = _col(c)
    iso = _ntz(_int(F.substring(c, 1, 4)), _int(F.substring(c, 6, 2)), _int(F.substring(c, 9, 2)))
    return F.when(c.rlike(_DAYFIRST), _ntz(*_dayfirst_fields(c))).when(c.rlike(_ISO_DATE), iso)


_DMY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_DMY_HMS = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"


def parse_date(c: ColumnOrName, with_time: bool = False) -> Column:
    """``dd/MM/yyyy`` to a date, or ``dd/MM/yyyy HH:mm:ss`` cut to its date; a mismatch gives null."""
    c = _col(c)
    return F.when(c.rlike(_DMY_HMS if with_time else _DMY), _ntz(*_dayfirst_fields(c))).cast("date")


_HMS = r"^[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"


def parse_time(c: ColumnOrName) -> Column:
    """``H:m:s`` to a zero-padded ``HH:mm:ss`` time of day; impossible times give null."""
    c = _col(c)
    h, m, s = _int(_nth(c, ":", 0)), _int(_nth(c, ":", 1)), _int(_nth(c, ":", 2))
    ok = c.rlike(_HMS) & (h < 24) & (m < 60) & (s < 60)
    return F.when(ok, F.format_string("%02d:%02d:%02d", h, m, s))


_COMPACT = r"^[0-9]{8}$"


def compact_date(c: ColumnOrName) -> Column:
    """``yyyyMMdd`` to a date; ``'00000000'``, ``'0'``, empty, null or impossible dates give null."""
    c = _col(c).cast("string")
    ymd = _ntz(_int(F.substring(c, 1, 4)), _int(F.substring(c, 5, 2)), _int(F.substring(c, 7, 2)))
    return F.when(c.rlike(_COMPACT), ymd).cast("date")


def nanos_to_date(c: ColumnOrName) -> Column:
    """UTC calendar date of an epoch-nanosecond long, computed without any time zone."""
    c = _col(c)
    days = (c - F.pmod(c, F.lit(NANOS_PER_DAY))) / F.lit(NANOS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def nanos_to_timestamp(c: ColumnOrName) -> Column:
    """Epoch nanoseconds to a UTC wall-clock timestamp without zone, whole seconds rounded down."""
    c = _col(c)
    seconds = ((c - F.pmod(c, F.lit(NANOS_PER_SECOND))).cast("decimal(20,0)") / F.lit(NANOS_PER_SECOND))
    return F.timestamp_add("SECOND", seconds.cast("bigint"), F.lit(_EPOCH).cast("timestamp_ntz"))


def from_nanos(c: ColumnOrName) -> Column:
    """Epoch nanoseconds to ``'yyyy-MM-dd HH:mm:ss'`` text in UTC; null, 0 or negative give null.

    ``1700000000999999999 -> '2023-11-14 22:13:20'``: the seconds are taken
    by integer division, so a value is never rounded up to the next second.
    """
    c = _col(c)
    return F.when(c > 0, F.date_format(nanos_to_timestamp(c), "yyyy-MM-dd HH:mm:ss"))


# --------------------------------------------------------------------------
# Tax ids
# --------------------------------------------------------------------------

_DV1_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)       # weights of the first CNPJ check digit
_DV2_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)    # weights of the second CNPJ check digit


def _weighted_sum(digits: Column, weights: Sequence[int]) -> Column:
    return F.aggregate(F.zip_with(digits, F.array(*[F.lit(w) for w in weights]), lambda d, w: d * w),
                       F.lit(0), lambda acc, x: acc + x)


def _check_digit(total: Column) -> Column:
    r = F.pmod(total, F.lit(11))
    return F.when(r < 2, F.lit(0)).otherwise(F.lit(11) - r)


def cnpj_check_digits(first12: ColumnOrName) -> Column:
    """Expected two check digits of a CNPJ from its first 12 characters; null unless all are digits.

    The digits are split once into an array and weighted with ``zip_with`` /
    ``aggregate``, which keeps the expression small (twelve separate
    substring terms per sum compile to a much larger and slower program).
    """
    s = _col(first12)
    digits = F.transform(F.split(s, ""), lambda x: x.cast("int"))
    d1 = _check_digit(_weighted_sum(digits, _DV1_WEIGHTS))
    d2 = _check_digit(_weighted_sum(digits, _DV2_WEIGHTS[:12]) + d1 * F.lit(_DV2_WEIGHTS[12]))
    return F.when(s.rlike(r"^[0-9]{12}$"), F.concat(d1.cast("string"), d2.cast("string")))
