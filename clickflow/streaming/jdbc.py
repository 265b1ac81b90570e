"""Adding micro-batch word counts into a relational table of running totals.

Each batch is written by Spark's JDBC writer to a staging table named for the
writer and batch id; one transaction then adds the staged counts into the
totals table (inserting new words) and records (writer, batch) in a ledger.
A replayed batch finds its ledger row and adds nothing. Values travel as
bound parameters through the JDBC writer, never spliced into SQL text.

PySpark has no public call for running that transaction, so the caller
passes ``connect``: a function returning a DB-API connection to the same
database (``cursor()``, ``commit()``, ``rollback()``, ``close()``).
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame

from clickflow.operators.words import word_count
from clickflow.streaming.runner import start_foreach_batch

# Additive merge of a staging table into the totals, standard SQL MERGE.
MERGE_TEMPLATE = (
    'MERGE INTO {target} t USING {staging} s ON t."{key}" = s."{key}" '
    'WHEN MATCHED THEN UPDATE SET "{value}" = t."{value}" + s."{value}" '
    'WHEN NOT MATCHED THEN INSERT ("{key}", "{value}") VALUES (s."{key}", s."{value}")'
)

# The same for MySQL, which has no MERGE.
MYSQL_UPSERT_TEMPLATE = (
    "INSERT INTO {target} (`{key}`, `{value}`) SELECT `{key}`, `{value}` FROM {staging} "
    "ON DUPLICATE KEY UPDATE `{value}` = `{value}` + VALUES(`{value}`)"
)


def staging_table(target: str, writer_id: str, batch_id: int) -> str:
    return f"{target}_stage_{writer_id}_{batch_id}"


def merge_staged(connect: Callable[[], object], target: str, staging: str, writer_id: str,
                 batch_id: int, key: str = "word", value: str = "wordcount", ledger: str | None = None,
                 dialect: str = "standard", placeholder: str = "?") -> bool:
    """Add a staged batch into ``target`` in one transaction, once per (writer, batch).

    ``placeholder`` is how the connection's driver marks parameters: ``?``, or
    ``%s`` where its ``paramstyle`` is ``format``.

    Returns True when the batch was merged, False when the ledger shows it
    was merged before (a replay). The staging table is dropped either way;
    any error rolls the whole transaction back.
    """
    ledger = ledger or f"{target}_batches"
    template = MYSQL_UPSERT_TEMPLATE if dialect == "mysql" else MERGE_TEMPLATE
    conn = connect()
    try:
        cur = conn.cursor()
        cur.execute(f"SELECT COUNT(*) FROM {ledger} WHERE writer_id = {placeholder} AND batch_id = {placeholder}",
                    (writer_id, batch_id))
        merged = cur.fetchone()[0] == 0
        if merged:
            cur.execute(template.format(target=target, staging=staging, key=key, value=value))
            cur.execute(f"INSERT INTO {ledger} (writer_id, batch_id) VALUES ({placeholder}, {placeholder})", (writer_id, batch_id))
        cur.execute(f"DROP TABLE {staging}")
        conn.commit()
        return merged
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def accumulate_jdbc(deltas: DataFrame, batch_id: int, url: str, target: str, writer_id: str,
                    connect: Callable[[], object], key: str = "word", value: str = "wordcount",
                    ledger: str | None = None, dialect: str = "standard",
                    placeholder: str = "?", **options: str) -> bool:
    """Add one batch's (key, value) deltas into ``target`` exactly once per (writer, batch).

    The staging table gets the database's own type for long text, so no word
    is cut or refused there.

    Executors write the deltas to a staging table through Spark's JDBC writer;
    the driver then runs ``merge_staged``.
    """
    staging = staging_table(target, writer_id, batch_id)
    (deltas.select(key, value).write.format("jdbc").option("url", url).option("dbtable", staging)
     .options(**options)
     .mode("overwrite").save())
    return merge_staged(connect, target, staging, writer_id, batch_id, key, value, ledger, dialect, placeholder)


def start_jdbc_word_totals(lines: DataFrame, url: str, target: str, writer_id: str,
                           connect: Callable[[], object], checkpoint: str,
                           trigger: str | None = "5 seconds", **options: str):
    """Stream job: count each batch's words and add them into the JDBC totals table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = word_count(batch).withColumnRenamed("total", "wordcount")
        accumulate_jdbc(counts, batch_id, url, target, writer_id, connect, **options)
    return start_foreach_batch(lines, handle, checkpoint, trigger)
