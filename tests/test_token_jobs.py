"""Derived keys, directors and attached metadata against plain-Python versions."""

import json
import struct
from collections import Counter

import pytest
from brute import active_pool_mints, live_state, programs, resolve_metadata
from conftest import data_dir

from stakelens.functions.addresses import find_program_address
from stakelens.functions.base58 import encode_bytes
from stakelens.plans import tokens as TK

DATA_SETS = pytest.mark.parametrize("data_set", ["sf0.001", "odd"])


def decoded_dsts(state, progs):
    """DST address to mint, for payloads of full length."""
    return {a: r["data"][8:40] for a, r in state.items() if r["owner"] == progs["dst"][0] and len(r["data"]) >= 204}


@DATA_SETS
def test_directors_sit_at_derived_addresses(spark, data_set):
    root = data_dir(data_set)
    progs, state = programs(root), live_state(root)
    keys, joined = {}, {}
    for address, mint in decoded_dsts(state, progs).items():
        dst, _ = find_program_address(b"dst_info" + mint, progs["dst"][0])
        director, _ = find_program_address(b"director" + dst, progs["director"][0])
        keys[encode_bytes(address)] = (encode_bytes(mint), encode_bytes(dst), encode_bytes(director))
        at = state.get(director)
        found = at is not None and at["owner"] == progs["director"][0] and len(at["data"]) >= 48
        fields = (encode_bytes(at["data"][8:40]), struct.unpack_from("<q", at["data"], 40)[0]) if found else (None, None)
        joined[encode_bytes(address)] = (encode_bytes(director), found, *fields)
    assert {r.address: (r.token_mint, r.dst_address, r.director_address) for r in TK.derive_director_keys(spark, root).collect()} == keys
    assert {r.address: tuple(r)[1:] for r in TK.join_directors(spark, root).collect()} == joined


@DATA_SETS
def test_metadata_is_attached_by_mint(spark, data_set):
    root = data_dir(data_set)
    progs, state, resolved = programs(root), live_state(root), resolve_metadata(root)
    mints = {encode_bytes(a): encode_bytes(m) for a, m in decoded_dsts(state, progs).items()}
    scrubbed = {a: {k: v for k, v in (resolved[m][1] or {}).items() if k != "createdOn"} for a, m in mints.items()}
    assert {r.address: json.loads(r.metadata) for r in TK.scrub_metadata(spark, root).collect()} == scrubbed
    rows = TK.attach_metadata(spark, root).collect()
    assert {r.id: r.mint for r in rows if r.kind == "dst"} == mints
    assert Counter(r.mint for r in rows if r.kind != "dst" and r.mint) == Counter(active_pool_mints(root, state, progs))
    for r in rows:
        source, metadata = resolved.get(r.mint, ("none", None))
        assert (r.source, None if r.metadata is None else json.loads(r.metadata)) == (source, metadata)
