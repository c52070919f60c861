"""Reference SQL for DuckDB that states what several queries return.

The statements live beside the jobs they describe (for example
:mod:`starloom.plans.line_rules_sql`); each reads the raw Parquet tables
registered as views under their table names.  Tests run both and compare;
the SQL is a second, independent statement of the rules, not part of any job.
"""

from __future__ import annotations


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL text, for every query that has one."""
    from .plans.line_rules_sql import SQL_BY_QUERY
    from .streaming.topic_sql import SQL_BY_QUERY as TOPIC_SQL
    return {**SQL_BY_QUERY, **TOPIC_SQL}
