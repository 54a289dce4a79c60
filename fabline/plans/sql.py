"""Reference SQL of the queries whose result plain SQL can state.

Each plan module defines its SQL beside the query as a top-level constant
named ``<QUERY>_SQL``; the text is DuckDB SQL over the tables registered as
views under their own names.  The tests compare every such query with its
SQL.
"""

from __future__ import annotations

from fabline.plans import capability, equipment, features, operations, process_log, quality


def oracle_queries() -> dict[str, str]:
    out = {}
    for mod in (capability, equipment, features, operations, process_log, quality):
        for name, value in vars(mod).items():
            if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str):
                out[name[:-4].lower()] = value
    return out


def oracle_cases() -> list[tuple[str, str, object]]:
    """``(query name, SQL, job)``, the job being ``<name>_job(spark, root)`` of
    the module that holds the SQL."""
    out = []
    for mod in (capability, equipment, features, operations, process_log, quality):
        for name, value in vars(mod).items():
            if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str):
                q = name[:-4].lower()
                out.append((q, value, getattr(mod, f"{q}_job")))
    return sorted(out, key=lambda c: c[0])


TABLES = ("process_log", "measurement_files", "op_log", "inspection_results", "panels", "lots",
          "product_specs", "process_labels", "steplog_c08", "steplog_c26", "steplog_c33")


def run_reference(root: str, sql: str):
    """Run reference SQL in DuckDB over the Parquet tables of ``root`` and return a pandas frame."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root.rstrip('/')}/{t}.parquet')")
    return con.execute(sql).fetch_df()
