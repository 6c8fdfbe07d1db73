"""Destination-key expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_prefix(prefix: Column | str) -> Column:
    """Strip every leading and trailing '/', then append exactly one.

    Null, empty and slash-only prefixes give ''.  Inner slashes, spaces and
    case are kept, so the function is idempotent.
    """
    stripped = F.btrim(F.coalesce(_col(prefix), F.lit("")), F.lit("/"))
    return F.when(stripped == "", F.lit("")).otherwise(F.concat(stripped, F.lit("/")))


def strip_leading_slashes(path: Column | str) -> Column:
    return F.regexp_replace(_col(path), r"^/+", "")


def base_name(path: Column | str) -> Column:
    """Text after the last '/' (the whole text without one, '' when it ends in '/')."""
    return F.substring_index(_col(path), "/", -1)


def key_preserve(prefix: Column | str, path: Column | str) -> Column:
    """Normalised prefix followed by the path without its leading slashes."""
    return F.concat(normalize_prefix(prefix), strip_leading_slashes(path))


def key_flat(prefix: Column | str, path: Column | str) -> Column:
    """Normalised prefix followed by the path's last segment only."""
    return F.concat(normalize_prefix(prefix), base_name(path))


def target_key(prefix: Column | str, path: Column | str, preserve_path: Column | str | bool) -> Column:
    """Path-preserving or flattened key, chosen per row by ``preserve_path``."""
    flag = F.lit(preserve_path) if isinstance(preserve_path, bool) else _col(preserve_path)
    return F.when(flag, key_preserve(prefix, path)).otherwise(key_flat(prefix, path))


def key_risk_flags(key: Column | str) -> dict[str, Column]:
    """Flags for keys that are risky on a file system or an object store."""
    k = _col(key)
    segments = F.split(k, "/", -1)
    return {
        "dot_segment": F.exists(segments, lambda s: (s == "..") | (s == ".")),
        "empty_segment": k.contains("//") | k.startswith("/"),
        "too_long": F.octet_length(k) > 1024,
        "control_char": k.rlike("[\\x00-\\x1F\\x7F]"),
        "edge_space": F.exists(segments, lambda s: s.startswith(" ") | s.endswith(" "))
        | k.startswith(" ")
        | k.endswith(" "),
    }
