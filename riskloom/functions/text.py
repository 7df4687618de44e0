"""Canonical text keys as native Spark column expressions.

Place names arrive in many spellings (case, composed or decomposed accents,
padding with tabs or no-break spaces).  ``normalize_key`` gives the canonical
key: Unicode NFKD decomposition, combining marks removed, upper case, outer
Unicode white space stripped, inner spaces kept.

Spark has no Unicode normaliser, so the decomposition is precomputed here from
``unicodedata`` for every code point of the Basic Multilingual Plane:

* characters whose stripped decomposition is one character or nothing (accented
  letters, combining marks, compatibility spaces) go into one ``translate`` call,
  which runs inside whole-stage codegen;
* the rarer characters that expand to several characters (ligatures, Hangul
  syllables, squared words) are looked up in a map, but only on rows that
  contain one, so ordinary rows never pay for it.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() treats as white space; str.strip() removes them.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _regex_class(chars: str) -> str:
    """Java regex character class for ``chars``, consecutive code points as ranges."""
    cps = sorted({ord(c) for c in chars})
    parts, i = [], 0
    while i < len(cps):
        j = i
        while j + 1 < len(cps) and cps[j + 1] == cps[j] + 1:
            j += 1
        lo, hi = cps[i], cps[j]
        parts.append(f"\\x{{{lo:04X}}}" if lo == hi else f"\\x{{{lo:04X}}}-\\x{{{hi:04X}}}")
        i = j + 1
    return "[" + "".join(parts) + "]"


WS_CLASS = _regex_class(WHITESPACE)
OUTER_WS_PATTERN = f"^{WS_CLASS}+|{WS_CLASS}+$"
WS_RUN_PATTERN = f"{WS_CLASS}+"


def _stripped_nfkd(ch: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))


HANGUL_FIRST, HANGUL_LAST = 0xAC00, 0xD7A3


@functools.lru_cache(maxsize=1)
def decomposition_tables() -> tuple[str, str, str, dict[str, str]]:
    """Return (source, target, deleted, expansions) up to U+2FFFF, where decompositions end.

    ``source[i]`` maps to ``target[i]``; characters in ``deleted`` map to nothing;
    ``expansions`` maps a character to its multi-character stripped decomposition.
    Hangul syllables are left out of ``expansions``: they decompose by formula
    (see :func:`_hangul_jamo`).
    """
    source, target, deleted, expansions = [], [], [], {}
    for cp in range(0x30000):
        if 0xD800 <= cp <= 0xDFFF or HANGUL_FIRST <= cp <= HANGUL_LAST:
            continue
        ch = chr(cp)
        out = _stripped_nfkd(ch)
        if out == ch:
            continue
        if len(out) == 1:
            source.append(ch)
            target.append(out)
        elif not out:
            deleted.append(ch)
        else:
            expansions[ch] = out
    return "".join(source), "".join(target), "".join(deleted), expansions


def strip_outer_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces...)."""
    return F.btrim(col, F.lit(WHITESPACE))


def collapse_ws(col: Column) -> Column:
    """Replace every run of Unicode white space by one space."""
    return F.regexp_replace(col, WS_RUN_PATTERN, " ")


def _char(code: Column) -> Column:
    """The BMP character of a code point."""
    return F.decode(F.unhex(F.lpad(F.hex(code), 4, "0")), "UTF-16BE")


def _hangul_jamo(c: Column) -> Column:
    """Conjoining jamo of a precomposed Hangul syllable (the Unicode decomposition formula)."""
    s = F.ascii(c) - HANGUL_FIRST
    lead = _char(F.lit(0x1100) + F.floor(s / 588))
    vowel = _char(F.lit(0x1161) + F.floor((s % 588) / 28))
    tail = F.when(s % 28 > 0, _char(F.lit(0x11A7) + s % 28)).otherwise(F.lit(""))
    return F.concat(lead, vowel, tail)


def _is_hangul(c: Column) -> Column:
    return (c >= F.lit(chr(HANGUL_FIRST))) & (c <= F.lit(chr(HANGUL_LAST)))


def _expanded(col: Column) -> Column:
    """Character-wise decomposition of a string holding multi-character expansions."""
    _, _, _, expansions = decomposition_tables()
    # One string literal, split into a map once by constant folding.
    packed = "\x02".join(f"{k}\x01{v}" for k, v in expansions.items())
    lookup = F.str_to_map(F.lit(packed), F.lit("\x02"), F.lit("\x01"))
    chars = F.split(col, "")
    mapped = F.transform(chars, lambda c: F.when(F.length(c) == 1, F.when(_is_hangul(c), _hangul_jamo(c))
                                                 .otherwise(F.coalesce(F.element_at(lookup, c), c))).otherwise(c))
    return F.array_join(mapped, "")


# Marks, in the first translate pass, a character that needs the slow path.
SLOW_MARK = "\uffff"


@functools.lru_cache(maxsize=1)
def _latin_tables() -> tuple[str, str, str]:
    """(class, source, target) of the characters up to U+017F that map to one character each."""
    source, target, deleted, expansions = decomposition_tables()
    single = {a: b for a, b in zip(source, target) if a < "\u0180"}
    plain = [chr(cp) for cp in range(0x180) if chr(cp) not in expansions and chr(cp) not in deleted]
    return _regex_class("".join(plain)), "".join(single), "".join(single.values())


def strip_accents(col: Column) -> Column:
    """NFKD decomposition with combining marks removed, as a native expression.

    Plain ASCII stays as it is, and Latin letters need only a short table.
    """
    latin, accented, bare = _latin_tables()
    return (F.when(F.octet_length(col) == F.length(col), col)
            .when(col.rlike(f"^{latin}*+\\z"), F.translate(col, accented, bare))
            .otherwise(_decomposed(col)))


def _decomposed(col: Column) -> Column:
    """The decomposition of any text."""
    source, target, deleted, expansions = decomposition_tables()
    multi = "".join(expansions)
    # One translate pass maps single decompositions, deletes marks and turns
    # every multi-character expansion into SLOW_MARK.
    first = F.translate(col, source + multi + deleted, target + SLOW_MARK * len(multi))
    slow = (F.instr(first, SLOW_MARK) > 0) | col.rlike(f"[\\x{{{HANGUL_FIRST:04X}}}-\\x{{{HANGUL_LAST:04X}}}]")
    # Rows on the slow path are decomposed char by char first; translate then
    # finishes the accents and marks that the expansion produced.
    return F.when(slow, F.translate(_expanded(col), source + deleted, target)).otherwise(first)


def normalize_key(col: Column | str) -> Column:
    """Canonical place key: NFKD, marks removed, upper case, outer white space stripped.

    Null stays null; inner spaces are kept as they are.
    """
    c = F.col(col) if isinstance(col, str) else col
    return strip_outer_ws(F.upper(strip_accents(c)))


def normalize_type(col: Column | str) -> Column:
    """Canonical incident type: trimmed, upper case, white-space runs collapsed; accents kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(collapse_ws(strip_outer_ws(c)))


def normalize_code(col: Column | str) -> Column:
    """Authority code: upper case with outer white space removed."""
    c = F.col(col) if isinstance(col, str) else col
    return strip_outer_ws(F.upper(c))


def normalize_key_py(text: str | None) -> str | None:
    """Plain-Python version of :func:`normalize_key`, for tests and small lookups."""
    if text is None:
        return None
    return _stripped_nfkd_str(text).upper().strip()


def _stripped_nfkd_str(text: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))
