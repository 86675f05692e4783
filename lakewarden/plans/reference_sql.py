"""Reference SQL for the batch jobs, for DuckDB over the same Parquet tables.

Each ``sql/<name>.sql`` file states what the job of the same name returns, as
a plain SQL query over views named after the tables (``change_feed``,
``customers``, ``categories``, ``inventory``). The files share the decoded
views of ``sql/decoded_feed.sql``. The tests run both and compare rows, so
the SQL is an independent second statement of each job's result.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
PRELUDE = "decoded_feed"
#: The same for the older schema's feed, and the jobs that read it.
LEGACY_PRELUDE, LEGACY_JOBS = "decoded_legacy_feed", ("order_deliveries", "legacy_migration")

#: Detectors counted by the defect summary, in report order.
SUMMARY_DETECTORS = ("late_arrivals", "double_submits", "status_regressions", "order_bursts",
                     "unpaid_orders", "oversold_products", "payment_mismatches", "unknown_shops")


def _body(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def defect_summary_sql() -> str:
    """Findings per detector: the row count of each detector's reference SQL."""
    parts = [f"SELECT '{name}' AS defect, count(*) AS findings FROM ({_strip_comments(_body(name))}) AS {name}"
             for name in SUMMARY_DETECTORS]
    return "\nUNION ALL\n".join(parts)


def reference_sql(name: str) -> str:
    """The full DuckDB query for job ``name``."""
    body = defect_summary_sql() if name == "defect_summary" else _body(name)
    return _body(LEGACY_PRELUDE if name in LEGACY_JOBS else PRELUDE) + "\n" + body


def reference_names() -> list[str]:
    """Jobs that have reference SQL."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in (PRELUDE, LEGACY_PRELUDE))
    return names + ["defect_summary"]
