"""Shell-style name patterns as Java regular expressions.

Patterns follow the rules of Python's ``fnmatch`` on a case-sensitive system:
the whole name must match; ``*`` matches any run of characters including '/',
newlines and a leading dot; ``?`` matches one character; ``[seq]`` and
``[!seq]`` match one character in or not in a set with ranges; an unclosed
``[`` and every other character are literal.

The patterns are translated once on the driver into one anchored regular
expression per list, so the row-level test is a single JVM-side ``rlike``.
Every literal character is written as ``\\x{hex}``, which keeps the output
valid for both Java regex and RE2.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _lit(ch: str) -> str:
    if ch.isascii() and ch.isalnum():
        return ch
    return "\\x{%x}" % ord(ch)


def _set_items(body: str) -> list[tuple[str, str]]:
    """Members of a bracket set as (low, high) pairs; a single char is (c, c).

    A '-' between two characters makes a range, a '-' first or last is
    literal, and a range whose low end is above its high end is empty.
    """
    items: list[tuple[str, str]] = []
    i, n = 0, len(body)
    while i < n:
        if i + 2 < n and body[i + 1] == "-":
            lo, hi = body[i], body[i + 2]
            if lo <= hi:
                items.append((lo, hi))
            i += 3
        else:
            items.append((body[i], body[i]))
            i += 1
    return items


def _translate_set(body: str, negate: bool) -> str:
    items = _set_items(body)
    if not items:
        return "." if negate else "(?!)"
    parts = []
    for lo, hi in items:
        parts.append(_lit(lo) if lo == hi else f"{_lit(lo)}-{_lit(hi)}")
    return "[" + ("^" if negate else "") + "".join(parts) + "]"


def glob_to_regex_body(pattern: str) -> str:
    """Unanchored regular-expression body for one glob pattern."""
    out: list[str] = []
    i, n = 0, len(pattern)
    while i < n:
        c = pattern[i]
        i += 1
        if c == "*":
            while i < n and pattern[i] == "*":
                i += 1
            out.append(".*")
        elif c == "?":
            out.append(".")
        elif c == "[":
            j = i
            if j < n and pattern[j] == "!":
                j += 1
            if j < n and pattern[j] == "]":
                j += 1
            while j < n and pattern[j] != "]":
                j += 1
            if j >= n:
                out.append(_lit("["))
                continue
            body = pattern[i:j]
            i = j + 1
            negate = body.startswith("!")
            if negate:
                body = body[1:]
            out.append(_translate_set(body, negate))
        else:
            out.append(_lit(c))
    return "".join(out)


def globs_to_regex(patterns: Iterable[str]) -> str | None:
    """One anchored, dot-all regex matching any of ``patterns``; None when empty."""
    bodies = [glob_to_regex_body(p) for p in patterns if p is not None]
    if not bodies:
        return None
    return "(?s)\\A(?:" + "|".join(bodies) + ")\\z"


def glob_filter(name: Column, include: Sequence[str] | None, exclude: Sequence[str] | None) -> Column:
    """True when ``name`` matches an include pattern and no exclude pattern.

    A null include list means ['*'] and an empty one keeps every name; a null
    or empty exclude list excludes nothing.
    """
    cond = F.lit(True)
    inc = globs_to_regex(include) if include else None
    exc = globs_to_regex(exclude) if exclude else None
    if inc is not None:
        cond = cond & name.rlike(inc)
    if exc is not None:
        cond = cond & ~name.rlike(exc)
    return F.coalesce(cond, F.lit(False))
