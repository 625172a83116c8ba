"""The comparison of demand models, with small models in place of the full ones."""

from __future__ import annotations

from tailwag.models import demand as dm
from tailwag.models.metrics import constant_errors, label_summary
from tailwag.plans import demand


def test_three_models_on_one_holdout(spark, sf0001, monkeypatch):
    data = demand.demand_data(spark, sf0001)
    monkeypatch.setattr(demand, "demand_model", lambda *_, **__: dm.fit_demand(data.train, trees=2))
    got = {r.model: r for r in demand.compare_demand_models(spark, sf0001, trees=2).collect()}
    assert {m: r.n_features for m, r in got.items()} == {"mean": 0, "current": 15, "recent": 17}
    mean = constant_errors(data.test, dm.LABEL, label_summary(data.train, dm.LABEL)["mean"])
    assert (got["mean"].test_rows, got["mean"].mae, got["mean"].rmse) == (mean["n"], mean["mae"], mean["rmse"])
    ranked = sorted(got.values(), key=lambda r: r.position)
    assert [r.position for r in ranked] == [1, 2, 3] and ranked == sorted(ranked, key=lambda r: (r.rmse, r.model))
    assert all(r.train_rows == data.train.count() and r.r2 is not None for r in ranked)
