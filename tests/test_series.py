"""Test that incrementally updated series match a full recompute after any change to silver."""

from datetime import datetime

import pytest

from tests.compare import assert_same_rows
from tests.failures import interrupted
from tests.messages import (
    CORRECTION_SCHEMA,
    make_enriched_df,
    make_df,
    message,
    make_correction,
    collect_sorted_rows,
)
from ticksieve.cli import main
from ticksieve.jobs.corrections import merge_into_silver
from ticksieve.jobs.retention import expire_old_rows
from ticksieve.jobs.series import SERIES_SPECS, read_series, update_series
from ticksieve.operators.charts import price_series, volume_series
from ticksieve.tables.layers import SILVER

SECONDS_PER_DAY = 86_400
DAYS = ["2024-03-13", "2024-03-14", "2024-03-15"]


@pytest.fixture
def silver(spark, namespace):
    """Load three days of trades with duplicates, null pairs and ties that sort differently by price and size."""
    rows = [
        message(day * SECONDS_PER_DAY + second) for day in range(3) for second in (0, 1)
    ]
    rows += [
        message(0),
        message(0, p=90.0, s=2.0),
        message(SECONDS_PER_DAY, pair=None),
        message(5, pair=None),
    ]
    table = namespace.table(SILVER)
    table.append(make_enriched_df(spark, rows).coalesce(2))
    assert update_series(namespace) == DAYS
    return table


def assert_up_to_date(namespace) -> None:
    trades = namespace.table(SILVER).read()
    assert_same_rows(read_series(namespace, "price"), price_series(trades))
    assert_same_rows(read_series(namespace, "size"), volume_series(trades))


def test_late_trade_renumbers_later_partitions_without_rewriting_them(
    spark, namespace, silver
):
    price_table = namespace.table(SERIES_SPECS["price"])
    later_files = {
        path for path in price_table.read().inputFiles() if DAYS[0] not in path
    }
    silver.append(make_enriched_df(spark, [message(-1)]))
    assert update_series(namespace) == DAYS[:1]
    assert later_files and later_files < set(price_table.read().inputFiles())
    assert collect_sorted_rows(read_series(namespace, days=DAYS[2:]), "point_no") == [
        (8,),
        (9,),
    ]
    assert_up_to_date(namespace)
    assert update_series(namespace) == []


def test_series_reflect_corrections_and_expiry(spark, namespace, silver):
    corrections = [
        make_correction(1, f"at{2 * SECONDS_PER_DAY}", "cancel"),
        make_correction(2, f"at{2 * SECONDS_PER_DAY + 1}", new_p=7.0),
    ]
    merge_into_silver(make_df(spark, corrections, CORRECTION_SCHEMA), namespace)
    expire_old_rows(namespace, datetime(2024, 3, 14), uploads_before=0)
    assert update_series(namespace) == [DAYS[0], DAYS[2]]
    assert_up_to_date(namespace)
    assert namespace.table(SERIES_SPECS["size"]).read(DAYS[:1]).isEmpty()
    assert update_series(namespace) == []


def test_interrupted_update_recovers_on_next_run(spark, namespace, silver, capsys):
    silver.append(make_enriched_df(spark, [message(SECONDS_PER_DAY + 2)]))
    with interrupted(SERIES_SPECS["price"]):
        update_series(namespace)
    main(["series", namespace.name])
    assert f"updated: {DAYS[1]}\n" in capsys.readouterr().out
    assert_up_to_date(namespace)
