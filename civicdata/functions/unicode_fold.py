"""ASCII folding of names, the way accents are stripped for join keys.

The rule is: decompose the text with Unicode NFKD, then keep only the ASCII
letters and digits, case kept.  Spark has no normalisation function, so the
rule is compiled once, from Python's ``unicodedata``, into two plain Spark
expressions that run inside whole-stage code generation:

* a ``translate`` map for every code point whose folded form is exactly one
  ASCII letter or digit (``'É' -> 'E'``, ``'º' -> 'o'``, ``'Ａ' -> 'A'``);
* a literal map for the code points that fold to several characters
  (``'½' -> '12'``, ``'Ǆ' -> 'DZ'``, ``'™' -> 'TM'``), applied character by
  character and only to values that contain one of them.

Whatever is left that is not ``[A-Za-z0-9]`` is removed by one regular
expression, which also covers every code point whose decomposition holds no
ASCII letter or digit.  The tables cover the Basic Multilingual Plane and the
Supplementary Multilingual Plane (U+0080 to U+1FFFF); beyond that no code point
decomposes to ASCII.
"""

from __future__ import annotations

import functools
import re
import unicodedata

_ASCII_ALNUM = re.compile(r"[A-Za-z0-9]")
_FIRST, _LAST = 0x80, 0x1FFFF


def fold_python(text: str | None) -> str:
    """The folding rule in plain Python, used to test the Spark expression."""
    if text is None:
        return ""
    return "".join(_ASCII_ALNUM.findall(unicodedata.normalize("NFKD", text)))


def _is_foldable(cp: int) -> bool:
    return not 0xD800 <= cp <= 0xDFFF


@functools.lru_cache(maxsize=1)
def folding_tables() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """Return ``(from_chars, to_chars, multi)`` generated from ``unicodedata``.

    ``from_chars[i]`` folds to ``to_chars[i]``; ``multi`` lists the code points
    that fold to two or more ASCII characters, with their folded text.
    """
    src, dst, multi = [], [], []
    for cp in range(_FIRST, _LAST + 1):
        if not _is_foldable(cp):
            continue
        ch = chr(cp)
        folded = fold_python(ch)
        if len(folded) == 1:
            src.append(ch)
            dst.append(folded)
        elif len(folded) > 1:
            multi.append((ch, folded))
    return "".join(src), "".join(dst), tuple(multi)
