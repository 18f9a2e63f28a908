"""Compare approximations with exact results and evaluate the sales model on held-out listings."""

import random
from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from chainfold.jobs import analytics
from chainfold.jobs.sql import prepend_ctes
from chainfold.sources.export import Export
from tests.builders import make_json_log, make_raw_log, collect_sorted
from tests.comparison import connect_duckdb
from tests.made_up import write_export


def run_reference_query(export_dir: str, query: str) -> list[tuple]:
    return connect_duckdb(export_dir).sql(prepend_ctes(query)).fetchall()


def roc_auc(scores: dict[int, float], labels: dict[int, bool]) -> float:
    """Return the probability that a sold listing outscores an unsold one, counting ties as half."""
    negative_scores = sorted(scores[key] for key in labels if not labels[key])
    positive_ranks = [
        (
            bisect_left(negative_scores, scores[key])
            + bisect_right(negative_scores, scores[key])
        )
        / 2
        for key in labels
        if labels[key]
    ]
    return sum(positive_ranks) / len(positive_ranks) / len(negative_scores)


@pytest.mark.parametrize("export", ["sample", "odd_export"])
def test_active_accounts_are_within_five_percent(spark, request, export):
    export_dir = request.getfixturevalue(export)
    query = """SELECT ts::DATE, count(*), list(s['from_addr']) || list(s['to_addr'])
               FROM typed WHERE event_table = 'token_transfer' GROUP BY ALL"""
    exact = {
        day: (count, set(accounts) - {None, ""})
        for day, count, accounts in run_reference_query(export_dir, query)
    }
    estimates = collect_sorted(analytics.approx_active_accounts(spark, export_dir))
    assert [row[:2] for row in estimates] == [
        (day, exact[day][0]) for day in sorted(exact)
    ]
    for day, _, daily, weekly in estimates:
        window = [
            accounts
            for other, (_, accounts) in exact.items()
            if 0 <= (day - other).days < 7
        ]
        assert daily == pytest.approx(len(exact[day][1]), rel=0.05, abs=2)
        assert weekly == pytest.approx(len(set().union(*window)), rel=0.05, abs=2)


@pytest.mark.parametrize("export", ["sample", "odd_export"])
def test_swap_quantiles_are_within_rank_error(spark, request, export):
    export_dir = request.getfixturevalue(export)
    query = """SELECT s['asset_in'] AS asset, list_sort(list(n['amount_in'])) FROM typed
               WHERE asset IS NOT NULL AND n['amount_in'] IS NOT NULL GROUP BY ALL"""
    amounts = dict(run_reference_query(export_dir, query))
    estimates = collect_sorted(analytics.approx_swap_size_quantiles(spark, export_dir))
    assert [row[0] for row in estimates] == sorted(amounts)
    for asset, count, *quantiles, max_amount in estimates:
        values = amounts[asset]
        assert (count, max_amount) == (len(values), values[-1])
        for quantile, probability in zip(quantiles, (0.5, 0.9, 0.99)):
            ranks = [
                rank for rank, value in enumerate(values, start=1) if value == quantile
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.001 * count + 1
            )


def test_sales_model_matches_price_baseline_on_holdout(spark, samples):
    export_dir = str(samples / "sf0.1")
    query = """SELECT log_id, coalesce(try_cast(s['price_per_unit'] AS DOUBLE), 'infinity'),
                      EXISTS (FROM market_facts WHERE kind = 'bought' AND id = i['listing_id'])
               FROM typed WHERE event_table = 'market_listed' AND ts >= '2026-04-01'"""
    listings = run_reference_query(export_dir, query)
    labels = {log_id: was_sold for log_id, _, was_sold in listings}
    first_run, second_run = (
        collect_sorted(analytics.predict_listing_sales(spark, export_dir))
        for _ in range(2)
    )
    scores = {log_id: score for log_id, _, _, score in first_run}
    assert first_run == second_run
    assert {log_id: was_sold for log_id, _, was_sold, _ in first_run} == labels
    baseline_auc = roc_auc({log_id: -price for log_id, price, _ in listings}, labels)
    assert roc_auc(scores, labels) >= max(baseline_auc - 0.02, 0.7)
    assert abs(sum(scores.values()) - sum(labels.values())) <= 0.1 * len(labels)


def test_sales_model_avoids_label_leakage_and_handles_edge_case_prices(
    spark, samples, sample, tmp_path
):
    market = Export(spark, sample).rules.address_of("market")

    def make_log(
        log_id: int, offset_days: int, log_type: str, listing_id: int, price=None
    ) -> dict:
        text = make_json_log(log_type, listingId=listing_id, pricePerUnit=price)
        timestamp = analytics.TRAINING_CUT + timedelta(offset_days)
        return {**make_raw_log(log_id, 9_000_000, market, text), "ts": timestamp}

    logs = [make_log(n, -1, "listed", n, 2**n) for n in range(10)]
    logs += [make_log(10 + n, -1, "bought", n) for n in range(5)]
    prices = [1, 500, None, "free", "1e30"]
    logs += [
        make_log(n, 0, "listed", n, price) for n, price in enumerate(prices, start=20)
    ]
    future_sales = [
        make_log(30 + n, 1, "bought", listing_id)
        for n, listing_id in enumerate([8, 9, 21])
    ]
    scores = []
    for name, rows in {
        "without": logs,
        "with": logs + future_sales,
        "untrained": logs[15:],
    }.items():
        export_dir = write_export(
            tmp_path / name, samples / "sf0.001", {"contract_logs": rows}
        )
        predictions_df = analytics.predict_listing_sales(spark, str(export_dir))
        scores.append(
            [
                score
                for _, score in collect_sorted(
                    predictions_df, "log_id", "sale_probability"
                )
            ]
        )
    assert scores[0] == scores[1]
    assert (
        1
        > scores[0][0]
        > scores[0][2]
        == scores[0][3]
        > scores[0][1]
        >= scores[0][4]
        > 0
    )
    assert scores[2] == [0.5] * 5


@pytest.mark.parametrize("price", ["{}e-9", "1000.000{:03}", "{}e40"])
def test_sales_model_ranks_by_price_at_any_scale(
    spark, samples, sample, tmp_path, price
):
    market = Export(spark, sample).rules.address_of("market")
    rng = random.Random(1)
    price_levels = {listing_id: rng.randrange(1, 1000) for listing_id in range(900)}
    labels = {
        listing_id: rng.randrange(1000) > level
        for listing_id, level in price_levels.items()
    }
    logs = []
    for listing_id, level in price_levels.items():
        ts_override = {
            "ts": analytics.TRAINING_CUT + timedelta(1 if listing_id < 400 else -1)
        }
        listed_log = make_json_log(
            "listed", listingId=listing_id, pricePerUnit=price.format(level)
        )
        logs.append(
            make_raw_log(listing_id, 9_000_000, market, listed_log) | ts_override
        )
        if labels[listing_id]:
            bought_log = make_json_log("bought", listingId=listing_id)
            logs.append(
                make_raw_log(1000 + listing_id, 9_000_000, market, bought_log)
                | ts_override
            )
    export_dir = write_export(tmp_path, samples / "sf0.001", {"contract_logs": logs})
    predictions_df = analytics.predict_listing_sales(spark, str(export_dir))
    scores = dict(collect_sorted(predictions_df, "log_id", "sale_probability"))
    holdout_labels = {listing_id: labels[listing_id] for listing_id in scores}
    baseline_auc = roc_auc(
        {listing_id: -price_levels[listing_id] for listing_id in scores}, holdout_labels
    )
    assert roc_auc(scores, holdout_labels) >= baseline_auc - 0.01
    assert abs(sum(scores.values()) - sum(holdout_labels.values())) <= 0.1 * len(
        holdout_labels
    )
