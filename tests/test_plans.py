"""Plan shape: decoders stay on the JVM, nothing pairs rows without a key,
and the log is aggregated once per job family."""

import re

import pytest
from conftest import data_dir

from stakelens.operators import tokens as TKO
from stakelens.operators import valuation as VO
from stakelens.plans import history as HP
from stakelens.plans import tokens as TK
from stakelens.sources.tables import Ledger


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decoders_run_without_python(spark):
    led = Ledger(spark, data_dir("sf0.001"))
    state = TKO.token_state(led.account_log, led.programs)
    for df in [TKO.dst_accounts(state, led.programs), TKO.director_accounts(state, led.programs),
               TKO.metadata_accounts(state, led.programs), VO.pool_records(led.account_log, led.programs),
               VO.stake_accounts(led.account_log, led.programs)]:
        text = plan_text(df)
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text, text


@pytest.mark.parametrize("job", [ TK.dst_registry, TK.stake_pool_registry,
                                 TK.resolve_token_metadata, HP.upsert_daily_price])
def test_no_pairing_without_keys(spark, job):
    df = job(spark, data_dir("sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    text = plan_text(df)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_valuation_state_shuffles_decoded_fields_once(spark):
    led = Ledger(spark, data_dir("sf0.001"))
    state = VO.valuation_state(led.account_log, led.programs)
    plan = state._jdf.queryExecution().optimizedPlan()
    text = plan.toString()
    assert text.count("Relation [") == 1 and "Join" not in text
    # The aggregation groups addresses with one struct of decoded fields.
    below = re.search(r"Aggregate \[[^\n]*\n[^\n]*Project \[([^\n]*)\]", text)
    assert below and "partial_max" in plan_text(state)
    columns = re.sub(r"\([^()]*\)", "", below[1])
    assert not re.search(r"(^|, )(data|parsed)#\d+(,|$)", columns)


def test_stake_sum_is_partially_aggregated(spark):
    led = Ledger(spark, data_dir("sf0.001"))
    sums = VO.sum_delegated_stake(VO.stake_accounts(led.account_log, led.programs))
    physical = plan_text(sums)
    assert "partial_sum" in physical and "partial_count" in physical


def test_unused_columns_are_not_read(spark):
    led = Ledger(spark, data_dir("sf0.001"))
    pools = VO.pool_records(led.account_log, led.programs).select("address")
    scan = [line for line in plan_text(pools).splitlines() if "FileScan parquet" in line][0]
    assert "data" in scan and "parsed" not in scan
    ticks = HP.read_price_ticks(spark, data_dir("sf0.001")).select("pool")
    assert "FileScan parquet" in plan_text(ticks)
