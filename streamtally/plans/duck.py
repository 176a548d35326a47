"""SQL fragments for DuckDB reference queries that restate what a job returns.

DuckDB cannot decode invalid UTF-8 with replacement, so ``utf8_repair`` rebuilds the decoder from
the Unicode table of well-formed byte sequences: the bytes become comma-terminated hex units, every
well-formed sequence is marked with ``;`` (four-, three-, two- and one-byte forms in turn; lead bytes
fix a sequence's length, so the passes cannot overlap), and each remaining maximal ill-formed
subpart becomes EF BF BD (U+FFFD).
"""

from __future__ import annotations

_C = "[89AB][0-9A-F]"
_WELL_FORMED = [
    ("(F0),((?:9[0-9A-F]|[AB][0-9A-F])),(%s),(%s)," % (_C, _C), 4),
    ("(F[1-3]),(%s),(%s),(%s)," % (_C, _C, _C), 4),
    ("(F4),(8[0-9A-F]),(%s),(%s)," % (_C, _C), 4),
    ("(E0),([AB][0-9A-F]),(%s)," % _C, 3),
    ("(E[1-9A-CEF]),(%s),(%s)," % (_C, _C), 3),
    ("(ED),([89][0-9A-F]),(%s)," % _C, 3),
    ("(C[2-9A-F]|D[0-9A-F]),(%s)," % _C, 2),
    ("([0-7][0-9A-F]),", 1),
]
# Maximal ill-formed subparts, longest alternatives first for each lead byte, then any single byte.
_ILL_FORMED = (
    "F0,(?:9[0-9A-F]|[AB][0-9A-F]),%s,|F0,(?:9[0-9A-F]|[AB][0-9A-F]),|F[1-3],%s,%s,|F[1-3],%s,"
    "|F4,8[0-9A-F],%s,|F4,8[0-9A-F],|F[0-4],|E0,[AB][0-9A-F],|E[1-9A-CEF],%s,|ED,[89][0-9A-F],"
    "|E[0-9A-F],|[0-9A-F]{2}," % (_C, _C, _C, _C, _C, _C)
)


def utf8_repair(col: str) -> str:
    """DuckDB expression decoding BLOB ``col`` as UTF-8, each malformed sequence becoming U+FFFD."""
    e = f"regexp_replace(hex({col}), '(..)', '\\1,', 'g')"
    for pattern, n in _WELL_FORMED:
        marks = ";".join(f"\\{i}" for i in range(1, n + 1)) + ";"
        e = f"regexp_replace({e}, '{pattern}', '{marks}', 'g')"
    e = f"regexp_replace({e}, '{_ILL_FORMED}', 'EF;BF;BD;', 'g')"
    repaired = f"decode(unhex(replace({e}, ';', '')))"
    return f"coalesce(try(decode({col})), {repaired})"


def space_split(text: str) -> str:
    """DuckDB list of tokens of ``text`` under Java's ``split(" ")`` rules."""
    return (
        f"CASE WHEN {text} = '' THEN [''] WHEN rtrim({text}, ' ') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({text}, ' '), ' ') END"
    )


def floor_ts(ts: str, seconds: int) -> str:
    """Epoch-aligned bucket start of ``ts`` as TIMESTAMPTZ."""
    s = f"(epoch_us({ts}) // 1000000)"
    return f"to_timestamp({s} - ({s} % {seconds}))"


# One row per record with decoded text; shared by the word-count reference queries.
RECORD_TEXTS = f"""
records AS (
  SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM log_records
),
texts AS (
  SELECT topic, "partition", "offset", key, "timestamp", {utf8_repair('value')} AS text FROM records
),
tokens AS (
  SELECT topic, "partition", "offset", key, "timestamp", unnest({space_split('text')}) AS word FROM texts
)"""
