"""Odd but possible inputs, all made up here: junk after JSON, unpaired
escapes, huge numbers, and publications out of order."""

import datetime as dt
import os

from conftest import data_dir
from pyspark.sql import functions as F

from stakelens.functions.decimals import PLAIN_DECIMAL
from stakelens.functions.jsontext import parse_json_document, parse_token_entry
from stakelens.operators.decode import stake_fields
from stakelens.operators.tokens import stake_pool_fields
from stakelens.plans.publish import publish_snapshot, refresh_all
from stakelens.plans.tokens import merge_metadata
from stakelens.sources.remote import _error_text


def column(spark, texts, make):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    return [r[0] for r in rows.orderBy("i").select(make(F.col("t"))).collect()]


def test_accounts_without_strict_json_have_no_stake_mint_or_type(spark):
    parsed = ["{'info':{'stake':{'delegation':{'stake':'7'}}},'accountType':1,'poolMint':'m'}", '{"info":{"stake":{"delegation":{"stake":"7"}}},"accountType":1,"poolMint":"m","note":"a\tb"}']
    assert column(spark, parsed, lambda t: stake_fields(F.lit(b"\0" * 80), t)["stake"]) == [None, None]
    for name, missing in (("account_type", 0), ("pool_mint", None), ("fields", None)):
        assert column(spark, parsed, lambda t: stake_pool_fields(t)[name]) == [missing, missing]


def test_stake_is_read_from_whole_json_only(spark):
    good = '{"info":{"stake":{"delegation":{"stake":"%s"}}}}'
    texts = [good % 7, good % 7 + "]", good % ("0" * 30 + "9"), good % "7\\n", good % "x"]
    stakes = column(spark, texts, lambda t: stake_fields(F.lit(b"\0" * 80), t)["stake"])
    assert [None if s is None else int(s) for s in stakes] == [7, None, 9, None, None]


def test_documents_keep_numbers_and_unpaired_escapes(spark):
    texts = ['{"n":' + "7" * 5000 + "}", '{"f":1e400,"d":0.123456789012345678901}', r'{"s":"\ud83d"}', '{"a":NaN}']
    docs = column(spark, texts, parse_json_document)
    assert [d.status for d in docs] == ["object", "object", "object", "invalid"]
    assert [d.doc for d in docs[:3]] == texts[:3]
    entry = column(spark, [r'{"address":"a","name":"\ud83d!","decimals":9,"chainId":1.5}'], parse_token_entry)[0]
    assert (entry.address, entry.name, entry.decimals, entry.chain_id) == ("a", "�!", 9, None)


def test_prices_end_where_their_digits_end(spark):
    assert column(spark, ["1.5", "1.5\n", " 1"], lambda t: t.rlike(PLAIN_DECIMAL)) == [True, False, False]


def test_error_text_is_whole():
    assert _error_text(ValueError("x" * 2000)).endswith("x" * 2000)


def test_merged_metadata_covers_every_decodable_account(spark):
    rows = merge_metadata(spark, data_dir("sf0.01")).collect()
    assert len(rows) == len({r.mint for r in rows}) == 218


def test_each_publication_returns_its_own_version(spark, tmp_path):
    root, out = data_dir("sf0.001"), os.path.join(tmp_path, "published")
    late, early = dt.datetime(2026, 4, 2, tzinfo=dt.timezone.utc), dt.datetime(2026, 4, 1, 1, tzinfo=dt.timezone.utc)
    versions = {r.version for r in publish_snapshot(spark, root, out, late).collect()}
    assert versions == {int(late.timestamp() * 1000)}
    assert {r.version for r in refresh_all(spark, root, out, early).collect()} == {int(early.timestamp() * 1000)}
