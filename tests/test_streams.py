"""Streams equal their batch jobs across batching and a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pyarrow.parquet as pq
import pytest

from compare import assert_matches_sql
from conftest import duck
from shopfloor.plans import tax_reports as tr
from shopfloor.sources.tables import table_path
from shopfloor.streaming import jobs


def _arrivals(data_dir: str, table: str, parts: int, in_sale_order: bool = False) -> list:
    """The table cut into ``parts`` Arrow tables in file order, or for receipt
    lines optionally in sale order (by their receipt's time)."""
    if in_sale_order:
        t = duckdb.sql(f"""
            SELECT l.* FROM read_parquet('{table_path(data_dir, table)}') l
            LEFT JOIN read_parquet('{table_path(data_dir, "receipts")}') r
              ON l.receipt_id = r.id
            ORDER BY r.ordered_at NULLS FIRST, l.receipt_id""").arrow().read_all()
    else:
        t = pq.read_table(table_path(data_dir, table))
    n = t.num_rows
    return [t.slice(k * n // parts, (k + 1) * n // parts - k * n // parts) for k in range(parts)]


def _deliver(chunks, source: str, start: int) -> None:
    os.makedirs(source, exist_ok=True)
    for i, chunk in enumerate(chunks, start):
        pq.write_table(chunk, f"{source}/{i:04d}.parquet")
        # files are taken by the time they were written, in milliseconds
        os.utime(f"{source}/{i:04d}.parquet", (1.6e9 + i, 1.6e9 + i))


def test_vat_stream_with_restart(spark, sf001):
    root = tempfile.mkdtemp(prefix="vat-stream-")
    chunks = _arrivals(sf001, "receipt_lines", 4)
    _deliver(chunks[:2], f"{root}/src", 0)
    jobs.stream_vat_by_quarter(spark, f"{root}/src", sf001, f"{root}/ck", f"{root}/out")
    _deliver(chunks[2:], f"{root}/src", 2)
    jobs.stream_vat_by_quarter(spark, f"{root}/src", sf001, f"{root}/ck", f"{root}/out")
    assert_matches_sql(jobs.latest_report(spark, f"{root}/out"), duck(sf001),
                       tr.VAT_BY_QUARTER_SQL)


def test_waiting_files_make_one_batch_and_repeats_count_once(spark, odd_dir, scratch_dir):
    chunks = _arrivals(odd_dir, "receipt_lines", 4)
    for start, some in ((0, chunks[:3]), (3, chunks[1:])):  # two files come twice
        _deliver(some, f"{scratch_dir}/src", start)
        jobs.stream_vat_by_quarter(spark, f"{scratch_dir}/src", odd_dir, f"{scratch_dir}/ck", f"{scratch_dir}/out")
    assert jobs._versions(spark, f"{scratch_dir}/out", "v") == [0, 1]
    assert_matches_sql(jobs.latest_report(spark, f"{scratch_dir}/out"), duck(odd_dir), tr.VAT_BY_QUARTER_SQL)
