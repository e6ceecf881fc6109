"""Updating the published warehouse: same result as a full load, one commit, nothing on a second run."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from aridlake.plans import update as U
from aridlake.plans import warehouse as W
from aridlake.plans.jobs import _default_cutoff
from aridlake.plans.star import Star
from aridlake.session import shared_root
from aridlake.sources.table_set import TableSet


def _folder(spark, name):
    return f"{shared_root(spark)}/tests/{name}-{uuid.uuid4().hex}"


def _content(wh, name):
    """Rows without what may differ between runs, with calendar ids replaced by their dates."""
    df = wh.read(name)
    if name == U.FACT:
        days = wh.read("dim_temps").select("id_temps", F.col("date_complete").alias("calendar_date"))
        df = df.join(days, "id_temps", "left")
    return df.select(*sorted(c for c in df.columns if c not in U.RUN_COLUMNS))


@pytest.mark.parametrize("back", [30, 300])
def test_update_equals_a_full_load(spark, odd, back):
    root, full = _folder(spark, "updated"), _folder(spark, "full")
    W.warehouse_load(spark, odd, root, until=_default_cutoff(Star(spark, odd), back))
    wh = W.Warehouse(spark, root)
    ids = wh.read(U.FACT).select(*U.DAY, "id_releve").collect()
    counts = U.warehouse_update(spark, odd, root).collect()
    W.warehouse_load(spark, odd, full)
    other = W.Warehouse(spark, full)
    for row in counts:
        mine, whole = _content(wh, row.table_name), _content(other, row.table_name)
        assert row.rows_after == row.rows_before + row.rows_inserted - row.rows_deleted == whole.count()
        assert mine.exceptAll(whole).count() == whole.exceptAll(mine).count() == 0, row.table_name
    assert sum(r.rows_inserted + r.rows_updated for r in counts) > 0
    after = {tuple(r) for r in wh.read(U.FACT).select(*U.DAY, "id_releve").collect()}
    assert {tuple(r) for r in ids} <= after and len({i for *_, i in after}) == len(after)

    state = wh.state()
    again = U.warehouse_update(spark, odd, root).collect()
    assert wh.state() == state
    assert all(r.rows_inserted == r.rows_updated == r.rows_deleted == 0 for r in again)


def test_a_stopped_update_leaves_the_old_state(spark, sf0001, monkeypatch):
    root = _folder(spark, "stopped")
    W.warehouse_load(spark, sf0001, root, until=_default_cutoff(Star(spark, sf0001)))
    wh = W.Warehouse(spark, root)
    before, rows = wh.state(), {t: wh.read(t).count() for t in W.TABLES}

    def stop(*_):
        raise RuntimeError("stopped between two writes")

    monkeypatch.setattr(U, "dashboard_of", stop)
    with pytest.raises(RuntimeError):
        U.warehouse_update(spark, sf0001, root)
    assert wh.state() == before and {t: wh.read(t).count() for t in W.TABLES} == rows


def test_partitions_without_changes_keep_their_files(spark):
    tables = TableSet(spark, _folder(spark, "parts"))
    first = tables.change()
    first.replace("t", spark.createDataFrame([(1, 1, "a"), (2, 2, "b")], "k int, part smallint, v string"), ["part"])
    first.commit()
    files = tables.state()["tables"]["t"]["files"]
    second, late = tables.change(), tables.change()
    second.replace_partitions("t", spark.createDataFrame([(3, 2, "c")], "k int, part smallint, v string"), ["part"])
    assert sorted(map(tuple, tables.read("t").collect())) == [(1, 1, "a"), (2, 2, "b")]
    second.commit()
    assert sorted(map(tuple, tables.read("t").collect())) == [(1, 1, "a"), (3, 2, "c")]
    assert tables.state()["tables"]["t"]["files"]["part=1"] == files["part=1"]
    late.replace("u", spark.range(1))
    with pytest.raises(Exception, match="(?i)exist"):
        late.commit()
    assert tables.names() == ["t"]


def test_compare_names_what_happened_to_each_key(spark):
    old = spark.createDataFrame([(1, "a", 1), (2, None, 2), (3, "c", 3), (4, "d", 4)], "k int, v string, id_releve int")
    new = spark.createDataFrame([(1, "a", 9), (2, "b", 2), (3, None, 3), (5, "e", 5)], "k int, v string, id_releve int")
    assert {r.k: r.op for r in U.compare(old, new, ["k"]).collect()} == {
        2: "update", 3: "update", 4: "delete", 5: "insert"}
