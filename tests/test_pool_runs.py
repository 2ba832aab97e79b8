"""One pool's price run and the yield history."""

import datetime as dt
import json

import brute
import pytest
from conftest import data_dir

from stakelens.plans import history as HP


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_single_pool_price_run(spark, tmp_path, data_set):
    root = data_dir(data_set)
    valued = brute.pool_valuation(root)
    day = dt.date(2026, 3, 31)
    for pool in (None, min(valued)):
        out = str(tmp_path / f"run-{pool}")
        rows = HP.single_pool_price_run(spark, root, pool, out=out).collect()
        (name,) = {r.pool for r in rows}
        if pool is None:
            assert valued[name][4] == max(v[4] for v in valued.values())
        else:
            assert name == pool
        prices = {r.day: r.price for r in rows}
        stored = {r.day: r.price for r in HP.read_price_history(spark, root).where(f"pool = '{name}'").collect()}
        assert prices == stored | {day: valued[name][5]} and len(prices) == len(rows)
        (line,) = spark.read.text(out).collect()
        assert set(json.loads(line.value)["prices"]) == {str(d) for d in prices}
    with pytest.raises(ValueError, match="no live pool"):
        HP.single_pool_price_run(spark, root, "1" * 32)
