"""Upsert into a database table over JDBC: parallel staging, then one merge statement.

Spark's JDBC writer can only append or overwrite.  The rows are therefore
written in parallel to a staging table, and a single statement run on the
driver merges them into the target by primary key: attributes of existing
rows are replaced (NULLs included), new keys are inserted, and columns not
listed - such as ``created_at`` with its insert-time default - are left
alone.  Running the same merge twice leaves the same table, so a retried
batch is harmless.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def merge_statement(target: str, staging: str, key: str, columns: list[str],
                    dialect: str = "postgresql") -> str:
    """The merge of ``staging`` into ``target`` by ``key`` for the given SQL dialect."""
    cols = [key] + columns
    if dialect == "postgresql":
        updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in columns)
        return (f"INSERT INTO {target} ({', '.join(cols)}) "
                f"SELECT {', '.join(cols)} FROM {staging} "
                f"ON CONFLICT ({key}) DO UPDATE SET {updates}")
    updates = ", ".join(f"{c} = s.{c}" for c in columns)
    return (f"MERGE INTO {target} t USING {staging} s ON t.{key} = s.{key} "
            f"WHEN MATCHED THEN UPDATE SET {updates} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) "
            f"VALUES ({', '.join('s.' + c for c in cols)})")


def upsert_jdbc(rows: DataFrame, url: str, target: str, key: str, columns: list[str],
                properties: dict[str, str], dialect: str = "postgresql") -> None:
    """Stage ``rows`` (one per key) and merge them into ``target`` in one statement."""
    staging = f"{target.replace('.', '_')}_stage_{uuid.uuid4().hex[:8]}"
    rows.select(key, *columns).write.jdbc(url, staging, mode="overwrite", properties=properties)
    spark = rows.sparkSession
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(merge_statement(target, staging, key, columns, dialect))
        stmt.executeUpdate(f"DROP TABLE {staging}")
        conn.commit()
    finally:
        conn.close()
