"""fabline: Spark jobs for printed-wiring-board panel process data.

The library reads equipment logs, UTF-16 measurement files, lot operation
logs and inspection verdicts, and turns them into per-panel capability
statistics, operation waits, wide per-panel process tables and a family of
equipment, route and quality reports.  Every job is a lazy Spark DataFrame
plan, so the same code serves one lot on a laptop or a whole production
history on a cluster.
"""

from fabline.session import build_session, storage_dir

__all__ = ["build_session", "storage_dir"]
