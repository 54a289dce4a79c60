"""Fragments of DuckDB SQL used by the reference SQL of the queries."""

# Unicode white space of the key-stripping rule (blank, tab, U+3000, ...).
_WS = r"[\s\x0B\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip_sql(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def secs_sql(start: str, end: str) -> str:
    """Whole seconds from start to end, truncated toward zero."""
    return f"CAST(trunc((epoch_us({end}) - epoch_us({start})) / 1000000.0) AS BIGINT)"


def nan_null_sql(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"
