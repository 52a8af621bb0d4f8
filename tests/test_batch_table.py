"""Compacting tables that streams write in one folder per micro-batch."""

from __future__ import annotations

import glob

import pytest

from stay_analytics.streaming.batch_table import BatchTable


def _batch(spark, number, size=3):
    return spark.createDataFrame([(i, number * 10 + i) for i in range(size)], "k long, v long")


def _rows(table):
    return sorted(tuple(r) for r in table.read().select("k", "v", "batch_id").collect())


@pytest.fixture()
def table(spark, scratch):
    table = BatchTable(spark, f"{scratch}/table")
    for number in range(5):
        table.write(number, _batch(spark, number))
    return table


def test_same_rows_and_fewer_files(spark, table):
    before = _rows(table)
    early = table.read()
    table.compact()
    assert _rows(table) == before and early.count() == len(before)
    table.remove_replaced()
    assert _rows(table) == before
    assert [p[-10:] for p in glob.glob(f"{table.path}/batch_id=*")] == ["batch_id=4"]
    table.compact()
    assert _rows(table) == before and len(glob.glob(f"{table.path}/_parts/*")) == 1
    assert table.before(0).count() == 0 and table.before(4).count() == 12


def test_replayed_batch_after_compaction(spark, table):
    table.compact()
    table.remove_replaced()
    before = _rows(table)
    table.write(4, _batch(spark, 4))
    assert _rows(table) == before
    for number in range(5, 12):
        table.write(number, _batch(spark, number))
        table.compact()
        table.remove_replaced()
    assert [r[2] for r in _rows(table)] == [b for _ in range(3) for b in range(12)]
    assert len(glob.glob(f"{table.path}/_parts/*")) <= 4


def test_half_finished_compaction(spark, table, monkeypatch):
    before = _rows(table)

    def interrupted(*_):
        raise InterruptedError

    monkeypatch.setattr(table, "_publish", interrupted)
    with pytest.raises(InterruptedError):
        table.compact()
    monkeypatch.undo()
    assert _rows(table) == before
    table.compact()
    table.remove_replaced()
    assert _rows(table) == before


def test_only_newest_rows_of_a_key(spark, table):
    table.compact(["k"])
    assert _rows(table) == [(k, 10 * b + k, b) for k in range(3) for b in (3, 4)]


def test_folders_of_other_runs_stay(spark, table):
    before = _rows(table)
    later = BatchTable(spark, table.path)
    later.compact()
    later.remove_replaced()
    assert len(glob.glob(f"{table.path}/batch_id=*")) == 5 and _rows(later) == before
    assert BatchTable(spark, table.path + "-new").before(3) is None
