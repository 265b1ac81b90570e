"""The JDBC merge transaction adds a batch once, skips replays and rolls back on errors.

A recording stand-in plays the DB-API connection; no database is involved.
"""

from __future__ import annotations

import pytest

from clickflow.streaming.jdbc import merge_staged


class RecordingConnection:
    """Made-up DB-API connection: remembers merged (writer, batch) pairs and statements."""

    def __init__(self, ledger: set, fail_on: str | None = None):
        self.ledger, self.fail_on, self.statements = ledger, fail_on, []
        self.committed = self.rolled_back = self.closed = False
        self._result = None

    def cursor(self):
        return self

    def execute(self, sql, params=()):
        self.statements.append(sql)
        if self.fail_on and self.fail_on in sql:
            raise RuntimeError("statement failed")
        if sql.startswith("SELECT COUNT(*)"):
            self._result = (1 if tuple(params) in self.ledger else 0,)
        elif sql.startswith("INSERT INTO") and "_batches" in sql:
            self.pending = tuple(params)

    def fetchone(self):
        return self._result

    def commit(self):
        if getattr(self, "pending", None):
            self.ledger.add(self.pending)
        self.committed = True

    def rollback(self):
        self.rolled_back = True

    def close(self):
        self.closed = True


def test_merge_runs_once_per_writer_and_batch():
    ledger: set = set()
    first = RecordingConnection(ledger)
    assert merge_staged(lambda: first, "word_totals", "word_totals_stage_w_3", "w", 3) is True
    assert any(s.startswith("MERGE INTO word_totals") for s in first.statements)
    assert first.committed and first.closed and ("w", 3) in ledger
    replay = RecordingConnection(ledger)
    assert merge_staged(lambda: replay, "word_totals", "word_totals_stage_w_3", "w", 3) is False
    assert not any(s.startswith("MERGE") for s in replay.statements)
    assert replay.statements[-1] == "DROP TABLE word_totals_stage_w_3" and replay.committed


def test_merge_rolls_back_on_failure():
    ledger: set = set()
    failing = RecordingConnection(ledger, fail_on="MERGE")
    with pytest.raises(RuntimeError):
        merge_staged(lambda: failing, "word_totals", "stage", "w", 1)
    assert failing.rolled_back and not failing.committed and failing.closed and not ledger


def test_mysql_dialect_uses_upsert():
    conn = RecordingConnection(set())
    merge_staged(lambda: conn, "word_totals", "stage", "w", 1, dialect="mysql")
    assert any("ON DUPLICATE KEY UPDATE" in s for s in conn.statements)


def test_stored_counts_are_matched_exactly_whatever_the_database_returns(spark, monkeypatch):
    from clickflow.sources import jdbc

    class AnyCase:
        """A table whose database takes words in any case as equal."""

        def __init__(self, rows):
            self.rows = rows

        def select(self, *columns):
            return self

        def where(self, condition):
            return self.rows.where("lower(word) = 'spark'")

        def join(self, *how):
            return self.rows.join(*how)

    rows = spark.createDataFrame([("spark", 1), ("Spark", 2), ("other", 3)], "word string, wordcount long")
    monkeypatch.setattr(jdbc, "jdbc_table", lambda *_, **__: AnyCase(rows))
    words = spark.createDataFrame([("spark",)], "word string")
    for most in (0, 10):
        found = jdbc.scan_jdbc_counts(spark, "url", "table", words, max_pushed=most)
        assert [tuple(r) for r in found.collect()] == [("spark", 1)]
