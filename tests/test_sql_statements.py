"""Queries that plain SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import pytest
from sqlcheck import same_rows

from vitalstream.plans import listing, notices, quality


@pytest.mark.parametrize("job,sql", [
    (notices.redelivered_messages, notices.REDELIVERED_MESSAGES_SQL),
    (quality.repeated_lines, quality.REPEATED_LINES_SQL),
    (quality.object_line_counts, quality.OBJECT_LINE_TOTALS_SQL),
    (quality.backup_objects, quality.BACKUP_OBJECTS_SQL),
    (listing.clean_listing, listing.CLEAN_LISTING_SQL),
    (listing.filter_shard_files, listing.FILTER_SHARD_FILES_SQL),
    (listing.derive_account_id, listing.DERIVE_ACCOUNT_ID_SQL),
    (listing.account_id_collisions, listing.ACCOUNT_ID_COLLISIONS_SQL),
])
def test_matches_duckdb(spark, sf01, job, sql):
    assert same_rows(job(spark, sf01), sf01, sql) == []
