"""A load stopped after any write and started again ends like one clean run."""

import pytest
from tallyhouse.plans import sales as S
from tallyhouse.sources.store import TableStore


class Stop(Exception):
    pass


def _stop_on(monkeypatch, method: str, when):
    original = getattr(TableStore, method)
    state = {"fired": False}

    def wrapped(self, name, *args, **kwargs):
        if not state["fired"] and when(name):
            state["fired"] = True
            raise Stop(name)
        return original(self, name, *args, **kwargs)

    monkeypatch.setattr(TableStore, method, wrapped)


def _rows(df):
    return sorted(tuple(r) for r in df.drop("update_date").collect())


@pytest.mark.parametrize("method,table", [("write_batches", "raw_sales"), ("write_batches", "sales_rejects"),
                                          ("merge", "silver_sales"), ("replace", "load_watermarks")])
def test_sales_load_restarts(spark, sf_tiny, scratch_dir, monkeypatch, method, table):
    clean = _rows(S.sales_restartable_load(spark, sf_tiny, scratch_dir + "/clean"))
    with monkeypatch.context() as m:
        _stop_on(m, method, lambda name: name == table)
        with pytest.raises(Stop):
            S.sales_restartable_load(spark, sf_tiny, scratch_dir + "/again")
    resumed = S.sales_restartable_load(spark, sf_tiny, scratch_dir + "/again")
    assert _rows(resumed) == clean
    store = TableStore(spark, scratch_dir + "/again")
    raw = store.read_batches("raw_sales")
    assert raw.count() == spark.read.parquet(sf_tiny + "/sale_drops.parquet").count()
    # a further run finds nothing new and changes nothing
    assert _rows(S.sales_restartable_load(spark, sf_tiny, scratch_dir + "/again")) == clean
