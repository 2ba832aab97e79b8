"""Command line: run one job over a data set and store its result.

    python -m stakelens JOB ROOT OUT [--master local[*]]

JOB is a job name (``python -m stakelens --list`` shows them), ROOT the
folder of input tables, OUT a new folder for the result as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from stakelens.plans import accounts, history, publish, tokens, valuation

JOBS = {
    name: getattr(module, name)
    for module, names in [
        (accounts, ["account_snapshot", "account_state_as_of", "account_log_validation", "scan_program_accounts",
                    "filter_by_bytes", "convert_key_columns"]),
        (valuation, ["decode_pool_accounts", "derive_pool_keys", "lookup_accounts", "scan_stake_accounts",
                     "sum_delegated_stake", "pool_assets", "share_price", "pool_valuation",
                     "daily_valuation_history", "pool_valuation_incremental"]),
        (tokens, ["decode_dst_accounts", "decode_director_accounts", "decode_metadata_accounts", "strip_nul_padding",
                  "derive_metadata_keys", "derive_director_keys", "join_directors", "flatten_stake_pools",
                  "filter_stake_pools", "join_mint_decimals", "parse_offchain_documents", "join_offchain_documents",
                  "read_legacy_tokens", "join_legacy_tokens", "merge_metadata", "resolve_token_metadata",
                  "metadata_coverage_summary", "scrub_metadata", "attach_metadata", "dst_registry",
                  "stake_pool_registry", "malformed_dst_accounts", "legacy_quarantine"]),
        (history, ["read_price_history", "read_price_ticks", "upsert_daily_price", "write_price_history",
                   "price_tick_quarantine", "pool_yield_history", "single_pool_price_run"]),
        (publish, ["write_registry_json", "refresh_all", "publish_snapshot"]),
    ]
    for name in names
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m stakelens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master when none is configured")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in sorted(JOBS.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.root and args.out) or args.job not in JOBS:
        parser.error("give a known JOB, ROOT and OUT (see --list)")
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"stakelens {args.job}").config("spark.ui.enabled", "false")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    JOBS[args.job](spark, args.root).write.mode("error").parquet(args.out)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
