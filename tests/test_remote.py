"""Batched remote reads with failures isolated per row or per batch."""

from decimal import Decimal

import sys

from pyspark import cloudpickle

from stakelens.sources import remote

# The made-up services below run inside Python workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fail_on_b(uri):
    if "b" in uri:
        raise ConnectionError("made-up failure")
    return '{"uri": "%s"}' % uri


def test_documents_once_each_and_failures_per_row(spark, tmp_path):
    uris = spark.createDataFrame([("a",), ("b",), ("a",), ("c",), (None,)], "uri string")
    rows = {r.uri: r for r in remote.fetch_documents(uris, fail_on_b, str(tmp_path / "docs"), 3).collect()}
    assert set(rows) == {"a", "b", "c"}
    assert rows["b"].body is None and "made-up failure" in rows["b"].error
    assert rows["a"].error is None and rows["a"].body == '{"uri": "a"}'


def node(keys):
    # Made-up node: fails any request holding key 7, answers the batch size as lamports.
    if any(k[0] == 7 for k in keys):
        raise TimeoutError("made-up timeout")
    return [None if k[0] % 5 == 0 else {"owner": bytes(32), "lamports": Decimal(len(keys)), "data": b"", "parsed": None}
            for k in keys]


def test_accounts_in_bounded_batches(spark, tmp_path):
    keys = spark.createDataFrame([(bytes([i % 256]) + bytes(31),) for i in range(300)] * 2, "address binary")
    rows = remote.fetch_accounts_batched(keys, node, str(tmp_path / "acc"), batch_size=10, parallelism=4).collect()
    assert len(rows) == 256
    failed = [r for r in rows if r.error is not None]
    assert any(bytes(r.address)[0] == 7 for r in failed)
    assert len(failed) <= 10 * 4
    ok = [r for r in rows if r.error is None]
    assert all(r.lamports <= 10 for r in ok if r.found)
    assert all((bytes(r.address)[0] % 5 == 0) == (not r.found) for r in ok)
