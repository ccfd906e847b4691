"""What the tests share: the folder of the test tables and comparisons with DuckDB."""

from __future__ import annotations

import math
import os


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, named by TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def duck_rows(sql: str, data_dir: str, tables: list[str] | None = None):
    """Run ``sql`` in DuckDB with each table of ``data_dir`` registered as a view."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    names = tables or [f[:-8] for f in os.listdir(data_dir) if f.endswith(".parquet")]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return round(float(v), places) + 0.0
    except Exception:
        pass
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, sql: str, data_dir: str, places: int = 6, rel: float = 1e-9,
                     key_cols: list[str] | None = None):
    """The Spark result and the DuckDB result hold the same multiset of rows.

    Rows are matched by ``key_cols`` (all columns by default, doubles rounded to
    ``places``) and doubles are compared with a relative tolerance, since sums in
    another order differ in the last bits.
    """
    got_cols = df.columns
    rows = [tuple(_norm(r[c], 12) for c in got_cols) for r in df.collect()]
    cols, expected = duck_rows(sql, data_dir)
    idx = [cols.index(c) for c in got_cols]
    exp = [tuple(_norm(r[i], 12) for i in idx) for r in expected]
    if key_cols is None:
        key_cols = list(got_cols)
    kpos = [got_cols.index(c) for c in key_cols]

    def key(t):
        k = [t[i] for i in kpos] if kpos else list(t)
        return tuple((x is None, str(round(x, places)) if isinstance(x, float) else str(x)) for x in k)

    rows.sort(key=key)
    exp.sort(key=key)
    assert len(rows) == len(exp), f"{len(rows)} rows, expected {len(exp)}"
    for a, b in zip(rows, exp):
        assert _close(a, b, rel), f"{a} != {b}"
