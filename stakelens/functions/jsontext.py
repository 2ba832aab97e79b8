"""JSON documents held as text: parsing helpers and object assembly.

Open JSON objects (fetched documents, fallback-list entries, merged
metadata) are carried as ``MAP<STRING, STRING>`` from key to the value's
JSON text.  Overlays are then plain map operations on the JVM and the
object is serialised back with :func:`object_text`, so nested values,
booleans, JSON nulls and escaped NULs survive unchanged.

Documents are parsed by Python's ``json`` module inside Arrow-batched
UDFs: it keeps the last value of a repeated key and rejects trailing junk,
which is exactly the validity rule the jobs need.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

FRAGMENTS = T.MapType(T.StringType(), T.StringType())

_JSON_SPACE = " \t\n\r"


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


class _Number(str):
    """JSON number kept as its exact source text."""


def parse_document(text: str | None):
    """('invalid' | 'object' | 'other', value) for one document text.

    A leading byte-order mark and surrounding JSON white space are dropped
    first.  NaN and Infinity are not JSON.  Numbers keep their text, so any
    size and any number of digits survive.
    """
    if text is None:
        return "invalid", None
    body = text.strip(_JSON_SPACE)
    if body.startswith("﻿"):
        body = body[1:].strip(_JSON_SPACE)
    try:
        value = json.loads(body, parse_float=_Number, parse_int=_Number, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return "invalid", None
    return ("object" if isinstance(value, dict) else "other"), value


_UNPAIRED = re.compile("[\ud800-\udfff]")


def dumps(value) -> str:
    """Compact JSON text of a parsed value.  Half of a surrogate pair, which no
    UTF-8 text can hold, stays an escape."""
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{dumps(k)}:{dumps(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(dumps, value)) + "]"
    return _UNPAIRED.sub(lambda m: f"\\u{ord(m[0]):04x}", json.dumps(value, ensure_ascii=False))


def _plain(text: str) -> str:
    """A string as UTF-8 can hold it: half of a surrogate pair is replaced."""
    return _UNPAIRED.sub("\ufffd", text)


def fragments_of(obj: dict) -> dict[str, str]:
    return {_plain(k): dumps(v) for k, v in obj.items()}


_DOC_TYPE = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("doc", T.StringType()),
        T.StructField("fields", FRAGMENTS),
    ]
)


def _documents_batch(texts: pd.Series) -> pd.DataFrame:
    status, docs, fields = [], [], []
    for t in texts.tolist():
        kind, value = parse_document(t)
        status.append(kind)
        if kind == "object":
            docs.append(dumps(value))
            fields.append(fragments_of(value))
        else:
            docs.append(None)
            fields.append(None)
    return pd.DataFrame({"status": status, "doc": docs, "fields": fields})


# Declared non-deterministic so that a filter on the result doesn't parse again.
_documents_udf = F.pandas_udf(_documents_batch, _DOC_TYPE).asNondeterministic()


def parse_json_document(text: Column) -> Column:
    """Struct(status 'invalid'|'object'|'other', doc normalised object text,
    fields MAP key -> value JSON)."""
    return _documents_udf(text)


def _int_or_none(v):
    if not isinstance(v, _Number) or not re.fullmatch(r"-?[0-9]{1,10}", v):
        return None
    return int(v) if -(2**31) <= int(v) < 2**31 else None


def _str_or_none(v):
    return _plain(v) if isinstance(v, str) and not isinstance(v, _Number) else None


_ENTRY_TYPE = T.StructType(
    [
        T.StructField("is_object", T.BooleanType()),
        T.StructField("address", T.StringType()),
        T.StructField("chain_id", T.IntegerType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("decimals", T.IntegerType()),
        T.StructField("logo_uri", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("doc", T.StringType()),
        T.StructField("fields", FRAGMENTS),
    ]
)


def _entries_batch(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for t in texts.tolist():
        kind, v = parse_document(t)
        if kind != "object":
            rows.append((False, None, None, None, None, None, None, None, None, None))
            continue
        tags = v.get("tags")
        plain = isinstance(tags, list) and all(isinstance(x, str) and not isinstance(x, _Number) for x in tags)
        tags = [_plain(x) for x in tags] if plain else None
        rows.append(
            (
                True,
                _str_or_none(v.get("address")),
                _int_or_none(v.get("chainId")),
                _str_or_none(v.get("symbol")),
                _str_or_none(v.get("name")),
                _int_or_none(v.get("decimals")),
                _str_or_none(v.get("logoURI")),
                tags,
                dumps(v),
                fragments_of(v),
            )
        )
    out = pd.DataFrame(rows, columns=[f.name for f in _ENTRY_TYPE.fields])
    for c in ("chain_id", "decimals"):
        out[c] = pd.array(out[c].tolist(), dtype="Int32")
    return out


_entries_udf = F.pandas_udf(_entries_batch, _ENTRY_TYPE).asNondeterministic()


def parse_token_entry(text: Column) -> Column:
    """Typed fields of one token-list entry (see :data:`_ENTRY_TYPE`)."""
    return _entries_udf(text)


def _history_items(text: str | None):
    """[(day, number text or None)] of a date-keyed object, else None."""
    import datetime as dt

    if text is None:
        return None
    body = text.strip(_JSON_SPACE)
    if body.startswith("\ufeff"):
        body = body[1:].strip(_JSON_SPACE)
    try:
        value = json.loads(body, parse_float=_Number, parse_int=_Number, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    if not isinstance(value, dict):
        return None
    items = []
    for k, v in value.items():
        try:
            if len(k) != 10:
                return None
            dt.date.fromisoformat(k)
        except ValueError:
            return None
        if v is not None and not isinstance(v, _Number):
            return None
        items.append((k, None if v is None else str(v)))
    return items


def _history_batch(texts: pd.Series) -> pd.DataFrame:
    parsed = [_history_items(t) for t in texts.tolist()]
    return pd.DataFrame({"ok": [p is not None for p in parsed], "entries": parsed})


_HISTORY_TYPE = T.StructType(
    [
        T.StructField("ok", T.BooleanType()),
        T.StructField(
            "entries",
            T.ArrayType(
                T.StructType([T.StructField("day", T.StringType()), T.StructField("price", T.StringType())])
            ),
        ),
    ]
)

_history_udf = F.pandas_udf(_history_batch, _HISTORY_TYPE)


def parse_history_document(text: Column) -> Column:
    """Struct(ok, entries ARRAY<day text, price number text or null>)."""
    return _history_udf(text)


def _entry(e: Column) -> Column:
    return F.concat(quoted(e["key"]), F.lit(":"), e["value"])


def object_text(fields: Column) -> Column:
    """JSON object text of a key -> value-JSON map (null map stays null)."""
    body = F.array_join(F.transform(F.map_entries(fields), _entry), ",")
    return F.when(fields.isNotNull(), F.concat(F.lit("{"), body, F.lit("}")))


def overlay(base: Column, top: Column) -> Column:
    """Shallow overlay: every key of ``top`` replaces the key of ``base``."""
    top = F.coalesce(top, F.create_map().cast(FRAGMENTS))
    kept = F.map_filter(base, lambda k, v: ~F.array_contains(F.map_keys(top), k))
    return F.map_concat(kept, top)


def without_key(fields: Column, key: str) -> Column:
    return F.map_filter(fields, lambda k, v: k != F.lit(key))


def quoted(text: Column) -> Column:
    """JSON string literal of a text column."""
    j = F.to_json(F.array(text))
    return F.substring(j, 2, F.length(j) - 2)


#: Spark's JSON reader accepts more than JSON unless told otherwise.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def whole_json(text: Column) -> Column:
    """The text if it is exactly one JSON value, else null.

    Path functions stop reading once they have their value, and they accept single
    quotes and raw control characters. Read as the first part of a list, strictly,
    only a complete value leaves both numbers in second place.
    """

    def followed_by(number: str) -> Column:
        listed = F.from_json(F.concat(F.lit("["), text, F.lit(f",{number}]")), "array<string>", _STRICT)
        return F.get(listed, 1) == number

    return F.when(followed_by("1") & followed_by("2"), text)
