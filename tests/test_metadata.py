"""Token metadata resolution and the registries built on it."""

import json

import pytest
from brute import resolve_metadata
from conftest import data_dir

from stakelens.plans import tokens as TK


@pytest.mark.parametrize("data_set", ["sf0.001", "odd", "sf0.01"])
def test_resolve_token_metadata(spark, data_set):
    root = data_dir(data_set)
    got = {r.mint: (r.source, None if r.metadata is None else json.loads(r.metadata))
           for r in TK.resolve_token_metadata(spark, root).collect()}
    want = resolve_metadata(root)
    assert set(got) == set(want)
    diff = [m for m in want if got[m] != want[m]]
    assert not diff, (diff[:3], [(got[m], want[m]) for m in diff[:2]])


def test_all_three_sources_occur(spark):
    rows = {r.source: r.mints for r in TK.metadata_coverage_summary(spark, data_dir("sf0.01")).collect()}
    assert set(rows) == {"chain", "legacy", "none"}
    assert all(v > 0 for v in rows.values())


def test_registries_follow_resolution(spark):
    root = data_dir("sf0.001")
    want = resolve_metadata(root)
    dsts = TK.dst_registry(spark, root).collect()
    decoded = TK.decode_dst_accounts(spark, root).where("error IS NULL").count()
    assert len(dsts) == decoded
    for r in dsts:
        data = json.loads(r.data)
        source, meta = want[data["tokenMint"]]
        expected = {} if meta is None else {k: v for k, v in meta.items() if k != "createdOn"}
        assert json.loads(r.metadata) == expected
        assert isinstance(data["lifetimeOperatorFees"], str) and isinstance(data["operatorFee"], int)
        if r.director is not None:
            assert set(json.loads(r.director)) == {"stakeTarget", "lastUpdatedAt"}
    pools = TK.stake_pool_registry(spark, root).collect()
    assert len(pools) == TK.filter_stake_pools(spark, root).count()
    for r in pools:
        source, meta = want[r.pool_mint] if r.pool_mint in want else ("none", None)
        assert r.source == source
        assert (None if r.metadata is None else json.loads(r.metadata)) == meta


def test_documents_are_classified(spark):
    rows = TK.parse_offchain_documents(spark, data_dir("odd")).collect()
    assert len({r.uri for r in rows}) == len(rows)
    for r in rows:
        assert r.valid <= r.fetched and r.is_object <= r.valid
        assert (r.doc is not None) == r.is_object
        if r.doc is not None:
            assert isinstance(json.loads(r.doc), dict)


@pytest.mark.parametrize("data_set", ["odd", "sf0.01"])
def test_documents_match_plain_parsing(spark, data_set):
    from brute import parse_json_text, table

    root = data_dir(data_set)
    want = {}
    for r in table(root, "offchain_docs"):
        if r["uri"] in want:
            continue
        fetched = r["error"] is None and r["body"] is not None
        kind, value = parse_json_text(r["body"]) if fetched else ("invalid", None)
        want[r["uri"]] = (fetched, fetched and kind != "invalid", kind == "object", value if kind == "object" else None)
    got = {r.uri: (r.fetched, r.valid, r.is_object, None if r.doc is None else json.loads(r.doc))
           for r in TK.parse_offchain_documents(spark, root).collect()}
    assert got == want


def test_documents_joined_by_clean_uri(spark):
    root = data_dir("odd")
    docs = {r.uri: r for r in TK.parse_offchain_documents(spark, root).collect()}
    for r in TK.join_offchain_documents(spark, root).collect():
        assert "\0" not in r.uri
        d = docs.get(r.uri)
        if d is None:
            assert r.doc_status == "missing"
        elif not d.fetched:
            assert r.doc_status == "failed"
        elif not d.valid:
            assert r.doc_status == "invalid"
        else:
            assert r.doc_status == ("object" if d.is_object else "other")
            assert r.doc == d.doc
