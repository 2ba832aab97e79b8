"""Token metadata resolution.

For each referenced mint the metadata is, in order of preference:

* ``chain``: the on-chain metadata record at the mint's derived metadata
  address, overlaid by the top-level keys of the fetched document for its
  cleaned URI (when that document is valid JSON), then by the mint's
  decimals;
* ``legacy``: otherwise the first fallback-list entry with that address;
* ``none``: otherwise nothing.

Attachment is always by mint, so one failed lookup never shifts another
mint's metadata.  Objects are carried as key -> value-JSON maps
(:mod:`stakelens.functions.jsontext`) and serialised once at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.functions.base58 import to_base58
from stakelens.functions.jsontext import (
    FRAGMENTS,
    object_text,
    overlay,
    parse_json_document,
    parse_token_entry,
    quoted,
    without_key,
)
from stakelens.operators.decode import metadata_columns, strip_nul
from stakelens.operators.keys import creators_to_text
from stakelens.operators.tokens import metadata_address
from stakelens.sources.programs import Programs


def parse_documents(docs: DataFrame) -> DataFrame:
    """One row per distinct uri: fetched, valid, is_object, doc and fields.

    Rows equal in uri are copies, so one is kept before anything is parsed;
    a document is parsed once however many mints share its URI.
    """
    one = docs.select("uri", "body", "error").dropDuplicates(["uri"])
    fetched = F.col("error").isNull() & F.col("body").isNotNull()
    parsed = one.withColumn("_p", F.when(fetched, parse_json_document(F.col("body"))))
    status = F.when(~fetched, F.lit("failed")).otherwise(F.col("_p.status"))
    return parsed.select(
        "uri",
        fetched.alias("fetched"),
        (fetched & (status != "invalid")).alias("valid"),
        (status == "object").alias("is_object"),
        status.alias("status"),
        F.col("_p.doc").alias("doc"),
        F.col("_p.fields").alias("doc_fields"),
    )


def read_legacy_tokens(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(tokens, quarantine) from the raw fallback list.

    tokens: entries that are JSON objects with a string address, typed, in
    list order; quarantine: the other entries with a reason.
    """
    parsed = entries.withColumn("_e", parse_token_entry(F.col("entry")))
    good = F.col("_e.is_object") & F.col("_e.address").isNotNull()
    tokens = parsed.where(good).select(
        "pos",
        F.col("_e.address").alias("address"),
        F.col("_e.chain_id").alias("chain_id"),
        F.col("_e.symbol").alias("symbol"),
        F.col("_e.name").alias("name"),
        F.col("_e.decimals").alias("decimals"),
        F.col("_e.logo_uri").alias("logo_uri"),
        F.col("_e.tags").alias("tags"),
        "entry",
        F.col("_e.doc").alias("doc"),
        F.col("_e.fields").alias("fields"),
    )
    reason = F.when(~F.col("_e.is_object"), F.lit("not a JSON object")).otherwise(F.lit("no string address"))
    quarantine = parsed.where(~good).select("pos", "entry", reason.alias("reason"))
    return tokens, quarantine


def first_legacy_entries(tokens: DataFrame) -> DataFrame:
    """Per exact address, the entry with the smallest position."""
    first = F.min_by(F.struct("pos", "entry", "fields"), "pos")
    return tokens.groupBy("address").agg(first.alias("_f")).select(
        "address",
        F.col("_f.pos").alias("legacy_pos"),
        F.col("_f.entry").alias("legacy_entry"),
        F.col("_f.fields").alias("legacy_fields"),
    )


def join_legacy_tokens(mints: DataFrame, first: DataFrame) -> DataFrame:
    return mints.join(first.withColumnRenamed("address", "mint"), "mint", "left")


def metadata_records(state: DataFrame, mints: DataFrame, programs: Programs) -> DataFrame:
    """Each mint's derived metadata address and the decoded metadata account there."""
    keyed = mints.where(F.col("mint_key").isNotNull()).withColumn(
        "metadata_key", metadata_address(programs, F.col("mint_key"))["address"]
    )
    accounts = state.where(F.col("owner") == F.lit(bytearray(programs.id("metadata"))))
    decoded = metadata_columns(accounts.select(F.col("address").alias("metadata_key"), "data")).drop("data")
    decoded = decoded.withColumnRenamed("mint", "mint_field")
    return keyed.join(decoded, "metadata_key", "left")


def onchain_fields(df: DataFrame) -> DataFrame:
    """Adds ``chain_fields``: the decoded record as a key -> JSON map.

    Keys in base58; name, symbol and uri without NULs; creators only when
    present.
    """
    df = creators_to_text(df).withColumns(
        {"_ua": to_base58("update_authority"), "_mint_text": to_base58("mint_field")}
    )
    data = F.to_json(
        F.struct(
            strip_nul("name").alias("name"),
            strip_nul("symbol").alias("symbol"),
            strip_nul("uri").alias("uri"),
            F.col("seller_fee_basis_points").alias("sellerFeeBasisPoints"),
            F.col("creators").alias("creators"),
        )
    )
    fields = F.create_map(
        F.lit("key"), F.col("key").cast("string"),
        F.lit("updateAuthority"), quoted(F.col("_ua")),
        F.lit("mint"), quoted(F.col("_mint_text")),
        F.lit("data"), data,
        F.lit("primarySaleHappened"), F.col("primary_sale_happened").cast("string"),
        F.lit("isMutable"), F.col("is_mutable").cast("string"),
    )
    return df.withColumn("chain_fields", fields).drop("_ua", "_mint_text")


def merge_fields(chain_fields, doc_fields, decimals):
    """On-chain map, overlaid by the document, then decimals set or removed."""
    merged = without_key(overlay(chain_fields, doc_fields), "decimals")
    with_decimals = F.map_concat(merged, F.create_map(F.lit("decimals"), decimals.cast("string")))
    return F.when(decimals.isNotNull(), with_decimals).otherwise(merged)


def merge_metadata(records: DataFrame, docs: DataFrame, decimals: DataFrame) -> DataFrame:
    """mint and metadata_fields of every decoded record whose document is
    valid JSON: the record, overlaid by the document and the mint's decimals."""
    records = onchain_fields(records.withColumn("clean_uri", strip_nul("uri")))
    docs = docs.select(F.col("uri").alias("clean_uri"), "status", "doc_fields")
    records = records.join(docs, "clean_uri").where(F.col("status").isin("object", "other"))
    merged = merge_fields(F.col("chain_fields"), F.col("doc_fields"), F.col("decimals"))
    return records.join(decimals.select("mint", "decimals"), "mint", "left").select("mint", merged.alias("metadata_fields"))


def resolve_token_metadata(
    state: DataFrame, mints: DataFrame, docs: DataFrame, first_legacy: DataFrame, decimals: DataFrame, programs
) -> DataFrame:
    """mint, source, metadata (JSON text), metadata_fields (map) per mint.

    ``state`` is :func:`stakelens.operators.tokens.token_state`; ``mints``
    holds mint text and mint_key; ``docs`` is :func:`parse_documents`;
    ``first_legacy`` is :func:`first_legacy_entries`; ``decimals`` is
    :func:`stakelens.operators.tokens.mint_decimals`.
    """
    records = metadata_records(state, mints, programs)
    records = records.where(F.col("error").isNull() & F.col("key").isNotNull())
    chain = merge_metadata(records, docs, decimals).withColumnRenamed("metadata_fields", "_chain")
    out = mints.select("mint").join(chain, "mint", "left").join(
        first_legacy.select(F.col("address").alias("mint"), "legacy_fields"), "mint", "left"
    )
    source = (
        F.when(F.col("_chain").isNotNull(), F.lit("chain"))
        .when(F.col("legacy_fields").isNotNull(), F.lit("legacy"))
        .otherwise(F.lit("none"))
    )
    fields = F.coalesce(F.col("_chain"), F.col("legacy_fields"))
    out = out.select("mint", source.alias("source"), fields.cast(FRAGMENTS).alias("metadata_fields"))
    return out.withColumn("metadata", object_text(F.col("metadata_fields")))
