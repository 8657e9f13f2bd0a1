"""Test anchors, totals, labels and threshold crossings against hand-computed results."""

from __future__ import annotations

import pytest

from tests.helpers import FINANCE_SCHEMA, collect_sorted_rows, table
from whalewatch.functions.times import utc
from whalewatch.operators.anchors import Horizon, compute_client_anchors
from whalewatch.operators.crossings import find_first_crossings, find_first_exceedances
from whalewatch.operators.labels import (
    Threshold,
    label_by_fixed_threshold,
    label_by_horizon,
    label_by_percentile,
)
from whalewatch.operators.totals import (
    aggregate_client_totals,
    aggregate_cutoff_deposits,
    explode_cutoffs,
    aggregate_period_amounts,
)


def test_second_anchor_can_be_null_or_equal_the_first(finance):
    assert collect_sorted_rows(compute_client_anchors(finance)) == [
        (1, utc("2021-01-01"), utc("2021-01-07 22:00")),
        (2, utc("2021-01-02"), None),
        (3, utc("2021-01-03"), utc("2021-01-03")),
    ]


def test_parses_horizon_from_name():
    assert Horizon.named("std_12w") == Horizon("std", 12)
    with pytest.raises(ValueError, match="unknown anchor"):
        Horizon.named("third_2w")


def test_before_cents_excludes_rows_exactly_at_cutoff(finance):
    deposits = aggregate_cutoff_deposits(
        finance, compute_client_anchors(finance), [Horizon("std", 4)]
    )
    assert collect_sorted_rows(
        explode_cutoffs(deposits), "client_id", "before_cents", "deposit_cents"
    ) == [
        (1, 15_000, 15_000),
        (2, None, 0),
        (3, 3_000, 100_000),
    ]


def test_total_equal_to_fixed_threshold_is_labelled_negative(finance):
    assert collect_sorted_rows(
        label_by_fixed_threshold(aggregate_client_totals(finance))
    ) == [
        (1, 150.0, 40.0, 2, False),
        (2, 0.0, 5.0, 0, False),
        (3, 1000.0, 0.0, 3, False),
    ]


@pytest.mark.parametrize("drop_zero, euros", [(False, 915), (True, 957.5)])
def test_percentile_threshold_is_exact(finance, drop_zero, euros):
    labels, threshold = label_by_percentile(finance, drop_zero=drop_zero)
    assert threshold == Threshold.of_euros(euros)
    assert collect_sorted_rows(labels.filter("label"), "client_id") == [(3,)]


def test_excludes_only_high_rollers_who_crossed_before_cutoff(finance):
    horizons = [Horizon("ftd", 0), Horizon("ftd", 4), Horizon("ftd", 6)]
    labels = label_by_horizon(finance, compute_client_anchors(finance), horizons)
    assert collect_sorted_rows(labels.filter("label"), "client_id", "horizon") == [
        (3, "ftd_0w"),
        (3, "ftd_4w"),
    ]
    assert labels.filter("NOT label").count() == 6


@pytest.mark.parametrize(
    "nulls_as_zero, nets", [(False, [40, 0, 0]), (True, [110, -5, 1000])]
)
def test_net_amount_with_null_deposit_or_withdrawal(finance, nulls_as_zero, nets):
    amounts = aggregate_period_amounts(finance, ["AllTime"], nulls_as_zero)
    assert collect_sorted_rows(amounts, "client_id", "net_amount") == list(
        enumerate(nets, start=1)
    )


def test_forward_filling_deposits_gives_an_earlier_crossing(finance):
    assert collect_sorted_rows(
        find_first_exceedances(finance, Threshold.of_euros(120))
    ) == [
        (1, utc("2021-01-08"), utc("2021-01-07 22:00")),
        (2, None, None),
        (3, utc("2021-01-31"), utc("2021-01-31")),
    ]


def test_single_row_can_exceed_threshold_when_hourly_total_does_not(spark):
    chargebacks = table(
        spark,
        FINANCE_SCHEMA,
        (1, "2021-01-01", -20, None),
        (1, "2021-01-01", -15, None),
    )
    threshold = Threshold.of_euros(-30)
    by_row = find_first_exceedances(chargebacks, threshold)
    by_hour = find_first_crossings(chargebacks, threshold)
    assert collect_sorted_rows(by_row, "exceeded_at") == [(utc("2021-01-01"),)]
    assert collect_sorted_rows(by_hour, "crossed_at") == [(None,)]


@pytest.mark.parametrize("inclusive, crossed", [(False, [3]), (True, [1, 3])])
def test_total_equal_to_threshold_crosses_only_when_inclusive(
    finance, inclusive, crossed
):
    crossings = find_first_crossings(finance, Threshold.of_euros(150), inclusive)
    assert collect_sorted_rows(
        crossings.filter("crossed_at IS NOT NULL"), "client_id"
    ) == list(zip(crossed))
