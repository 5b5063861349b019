"""Test that jobs never reinsert expired rows or report them as lost."""

from datetime import UTC, datetime

import pytest

from tests.messages import (
    CORRECTION_SCHEMA,
    START_MS,
    make_df,
    land,
    message,
    make_correction,
    collect_sorted_rows,
)
from ticksieve.jobs.backfill import merge_backfill
from ticksieve.jobs.corrections import merge_into_silver, reprocess_quarantine
from ticksieve.jobs.landing import reconcile_uploads
from ticksieve.jobs.load import full_refresh, reconcile_layers
from ticksieve.jobs.retention import expire_old_rows
from ticksieve.tables.expiry import Expiry
from ticksieve.tables.layers import QUARANTINE, SILVER


def timestamp_at(offset_seconds: int) -> datetime:
    return datetime.fromtimestamp(START_MS // 1000 + offset_seconds, UTC)


def read_trade_ids(namespace, spec=SILVER) -> list[str]:
    return [
        trade_id
        for (trade_id,) in collect_sorted_rows(namespace.table(spec).read(), "trade_id")
    ]


@pytest.fixture
def loaded(tmp_path, namespace):
    """Load two uploads, each with valid and invalid trades before and after second 100."""
    for upload in (1, 2):
        offsets = (upload, 100 + upload)
        invalid_messages = (message(10 + second, p=None) for second in offsets)
        land(tmp_path / f"upload={upload}", [*map(message, offsets), *invalid_messages])
    full_refresh(str(tmp_path), namespace)
    return namespace


def test_backfill_does_not_reinsert_expired_trades(spark, loaded):
    backfill = make_df(spark, map(message, (1, 50, 100, 101))).drop("batch_no")
    assert collect_sorted_rows(merge_backfill(backfill, loaded), "trade_id") == [
        ("at100",),
        ("at50",),
    ]
    expire_old_rows(loaded, timestamp_at(100), uploads_before=0)
    assert merge_backfill(backfill, loaded).isEmpty()
    assert read_trade_ids(loaded) == ["at100", "at101", "at102"]


def test_corrections_do_not_write_trades_older_than_retention_cutoff(spark, loaded):
    expire_old_rows(loaded, timestamp_at(100), uploads_before=2)
    price_corrections = [make_correction(n, f"at{n}", new_p=7.0) for n in (12, 112)]
    corrections = make_df(
        spark,
        [*price_corrections, make_correction(1, "at101", new_t=START_MS)],
        CORRECTION_SCHEMA,
    )
    for _ in range(2):
        merge_into_silver(corrections, loaded)
        reprocess_quarantine(corrections, loaded)
        assert read_trade_ids(loaded) == ["at102", "at112"]
        assert read_trade_ids(loaded, QUARANTINE) == []


def test_reconciliation_reports_lost_rows_but_not_expired_rows(tmp_path, loaded):
    expire_old_rows(loaded, timestamp_at(100), uploads_before=2)
    assert collect_sorted_rows(reconcile_layers(loaded), "*") == [(2, 2, 1, 1, 0, 0)]
    assert collect_sorted_rows(reconcile_uploads(str(tmp_path), loaded), "*") == [
        (2, 4, 4, 0, 0)
    ]
    silver = loaded.table(SILVER)
    silver.replace(silver.read().where("trade_id <> 'at102'"))
    assert collect_sorted_rows(reconcile_layers(loaded), "*") == [(2, 2, 0, 1, 1, 0)]


def test_cutoff_is_recorded_and_blocks_full_refresh_only_if_rows_expired(
    tmp_path, loaded
):
    expire_old_rows(loaded, timestamp_at(0), uploads_before=1)
    assert Expiry.of(loaded) == Expiry()
    full_refresh(str(tmp_path), loaded)
    expire_old_rows(loaded, timestamp_at(0), uploads_before=2)
    assert Expiry.of(loaded) == Expiry(uploads_before=2)
    with pytest.raises(RuntimeError, match="have expired"):
        full_refresh(str(tmp_path), loaded)
