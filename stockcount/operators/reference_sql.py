"""Reference SQL for DuckDB, stating what each query returns.

The ``sql/`` files beside this module are plain DuckDB statements over the
raw tables registered as views ``workers``, ``sbc_counts`` and
``cc_counts``.  Shared steps are named relations (``counts``, ``acounts``,
``tasks``, ``atasks``, ``steps``, ``pairs``, ``offsets``); this module
prefixes each statement with the ones it needs as common table expressions,
so every statement runs on its own.  They are a second, independent
statement of the results, used to test the Spark operators.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Shared relations, in dependency order, and the files defining them.
_SHARED = [
    ("counts", "prepared_counts"),
    ("acounts", "annotated_counts"),
    ("tasks", "final_counts"),
    ("atasks", None),
    ("steps", "recount_steps"),
    ("pairs", "adjacent_pairs"),
    ("offsets", "adjacent_offsets"),
]

# Queries that embed another query's statement as a subquery.
_EMBEDDED = {"shelf_days", "worker_sessions", "audit_rows", "audit_tasks", "stock_record_corrections", "sbc_cc_match", "time_loss", "worker_productivity",
             "worker_error_rate", "worker_contribution", "worker_types", "worker_risk_rank"}

_ATASKS = ("SELECT t.*, a.site, a.zone, a.bay, a.level, a.slot, "
           "CAST(t.first_start_ts AS DATE) AS work_date "
           "FROM tasks t LEFT JOIN (SELECT DISTINCT location, site, zone, bay, level, slot "
           "FROM acounts) a USING (location)")


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")


def _body(name: str) -> str:
    sql = _text(name)
    for inner in _EMBEDDED:
        sql = sql.replace("{" + inner + "}", _text(inner))
    return sql


def with_shared_relations(sql: str) -> str:
    """``sql`` (which may use the shared relations) as a complete statement."""
    ctes = []
    for rel, file in _SHARED:
        ctes.append(f"{rel} AS ({_ATASKS if file is None else _body(file)})")
    return "WITH " + ",\n".join(ctes) + f",\nresult AS ({sql})\nSELECT * FROM result"


def duckdb_query(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    return with_shared_relations(_body(name))


# Jobs whose result is another query's result (reports return their main
# mart; ingest returns the prepared counts).
SAME_RESULT = {
    "ingest_counts": "prepared_counts",
    "location_error_report": "location_errors",
    "category_error_report": "category_errors",
    "adjacent_location_report": "adjacent_cross_table",
    "operations_kpi_report": "inventory_accuracy",
    "improvement_report": "improvement_priority",
}


def duckdb_queries() -> dict[str, str]:
    """Every query with a reference statement."""
    shared = {"prepared_counts", "annotated_counts", "shelf_days"}
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in shared)
    out = {name: duckdb_query(name) for name in names}
    out.update({job: duckdb_query(same) for job, same in SAME_RESULT.items()})
    return out
