"""Compare searches and solvers that have no reference SQL query against brute-force results."""

import itertools
import unicodedata
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from lotfolio.functions.text import WHITESPACE
from lotfolio.models.peers import correlated_peers
from lotfolio.operators.components import connected_components
from lotfolio.operators.identity import suggest_tickers
from lotfolio.operators.overlap import assets_held_together, similar_accounts
from lotfolio.operators.relational import tile
from lotfolio.operators.risk_parity import risk_parity_weights
from lotfolio.plans import shares
from lotfolio.plans.defaults import AS_OF
from lotfolio.runtime import GROUP_ROWS_KEY
from tests.comparison import recent_returns, run_sql, run_reference_query
from tests.tables import make_dataframe, collect_sorted


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance, capped at 3."""
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        previous, row = row, [i]
        for j, right_char in enumerate(right, start=1):
            row.append(
                min(
                    previous[j] + 1,
                    row[-1] + 1,
                    previous[j - 1] + (left_char != right_char),
                )
            )
        if min(row) > 2:
            break
    return min(row[-1], 3)


def reference_nearest_names(
    unmatched_names: set[str], ticker_rows: list[dict]
) -> list[tuple]:
    def normalize(name):
        return unicodedata.normalize("NFC", name.strip(WHITESPACE)).lower()

    expected = []
    for name in sorted(unmatched_names):
        distance, _, asset, ticker = min(
            (
                edit_distance(normalize(name), normalize(row["asset"])),
                -row["seq"],
                row["asset"],
                row["ticker"],
            )
            for row in ticker_rows
        )
        expected.append(
            (name, asset, ticker, distance)
            if distance <= 2
            else (name, None, None, None)
        )
    return expected


def reference_similar_pairs(purchases: list[dict]) -> list[tuple]:
    holdings: dict[int, set] = {}
    for row in purchases:
        holdings.setdefault(row["account_id"], set()).add(row["asset"])
    return [
        (a, b, len(holdings[a] & holdings[b]), similarity)
        for a, b in itertools.combinations(
            sorted(account for account in holdings if len(holdings[account]) >= 5), 2
        )
        if (
            similarity := len(holdings[a] & holdings[b])
            / len(holdings[a] | holdings[b])
        )
        >= 0.75
    ]


@pytest.mark.query("ticker_suggestions")
def test_ticker_suggestions_match_nearest_names(result, data_dir):
    unmatched = run_sql(
        "SELECT asset FROM (FROM buys UNION FROM sells) EXCEPT SELECT asset FROM tickers",
        data_dir,
    )
    expected = reference_nearest_names(
        set(unmatched["asset"].drop_null().to_pylist()),
        run_reference_query("symbols", data_dir).to_pylist(),
    )
    assert collect_sorted(result) == expected


def test_ticker_suggestions_handle_edits_at_any_position(spark):
    rng = Random(3)

    def add_typos(name):
        for _ in range(rng.randint(1, 3)):
            index = rng.randint(0, len(name))
            name = (
                name[:index]
                + rng.choice(["", "a", "𝒵"])
                + name[index + rng.randint(0, 1) :]
            )
        return name

    known_names = sorted(
        {"".join(rng.choices("ab𝒵", k=length)) for length in [*range(34)] * 2}
    )
    ticker_rows = [
        {"seq": seq, "asset": name, "ticker": f"T{seq}"}
        for seq, name in enumerate(known_names)
    ]
    unmatched_names = {add_typos(name) for name in known_names * 4} - set(known_names)
    trades = make_dataframe(
        spark, "buys", [{"asset": name} for name in unmatched_names]
    )
    assert collect_sorted(
        suggest_tickers(trades, make_dataframe(spark, "tickers", ticker_rows))
    ) == reference_nearest_names(unmatched_names, ticker_rows)


@pytest.mark.query("similar_portfolios")
def test_similar_portfolios_match_brute_force(result, data_dir):
    purchases = run_sql(
        "SELECT account_id, asset FROM buys WHERE quantity > 0 AND asset IS NOT NULL",
        data_dir,
    )
    expected = reference_similar_pairs(purchases.to_pylist())
    assert expected and collect_sorted(result) == expected


def test_similar_accounts_handles_identical_and_large_portfolios(strained):
    rng = Random(5)
    portfolios = (
        [range(6)] * 40 + [range(7)] * 20 + [range(200), range(50, 200), range(51, 200)]
    )
    portfolios += [rng.sample(range(10), rng.randint(4, 9)) for _ in range(50)]
    purchases = [
        {"account_id": n, "asset": f"A{a}", "quantity": 1}
        for n, assets in enumerate(portfolios)
        for a in assets
    ]
    assert collect_sorted(
        similar_accounts(make_dataframe(strained, "buys", purchases))
    ) == reference_similar_pairs(purchases)


def test_assets_held_together_counts_large_accounts_without_pair_explosion(spark):
    large_accounts = spark.range(4 * 60_000).selectExpr(
        "id % 4 AS account_id", "concat('A', id DIV 4) AS asset"
    )
    single_asset_accounts = spark.range(60_000).selectExpr(
        "10 + id AS account_id", "concat('A', id) AS asset"
    )
    second_asset = spark.sql("SELECT 10L AS account_id, 'A1' AS asset")
    pairs = assets_held_together(
        large_accounts.union(single_asset_accounts).union(second_asset)
    )
    assert collect_sorted(
        pairs, "asset_a", "asset_b", "holders_both", "holders_a", "holders_b"
    ) == [("A0", "A1", 5, 5, 6)]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_connected_components_handles_chain_and_star_graphs(request, session):
    spark = request.getfixturevalue(session)
    chain = spark.range(1500).selectExpr("id AS node_a", "id + 1 AS node_b")
    star = spark.range(2001, 3000).selectExpr("2000L AS node_a", "id AS node_b")
    sizes = connected_components(chain.union(star)).groupBy("component").count()
    assert collect_sorted(sizes, "count") == [(1000,), (1501,)]


@pytest.mark.parametrize("group_rows", [50_000, 1000])
def test_risk_parity_handles_many_perfectly_correlated_and_anticorrelated_assets(
    spark, group_rows
):
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_KEY, group_rows)
    close_expr = "if(id % 2 = 0, 100D, if(id < 800, 101D, 98D)) AS close_price"
    quotes = session.range(802).selectExpr(
        "id AS seq",
        "string(id DIV 2) AS ticker",
        "DATE '2024-01-29' + int(id % 2) AS quote_date",
        close_expr,
    )
    holdings = quotes.selectExpr("1 AS account_id", "ticker")
    weight_by_ticker = dict(
        collect_sorted(risk_parity_weights(holdings, quotes, AS_OF), "ticker", "weight")
    )

    weights = np.array([weight_by_ticker[str(i)] for i in range(401)])
    returns = np.array([0.01] * 400 + [-0.02])
    risk_contributions = weights * returns * (returns @ weights + returns * weights)
    assert weights.sum() == pytest.approx(
        1
    ) and risk_contributions / risk_contributions.mean() == pytest.approx(1, rel=1e-7)


def assert_high_peer_recall(result: pd.DataFrame, returns: pd.DataFrame) -> None:
    correlations = returns.T.corr()
    top_k = min(5, len(returns) - 1)
    assert sorted(result.ticker.unique()) == sorted(returns.index)
    hits = []
    for ticker, peers in result.sort_values("place").groupby("ticker"):
        exact_correlations = correlations[ticker].drop(ticker)
        assert list(peers.place) == list(range(1, top_k + 1)) and peers.peer.is_unique
        assert peers.correlation.is_monotonic_decreasing
        assert peers.correlation.values == pytest.approx(
            exact_correlations[peers.peer].values
        )
        hits += list(
            peers.correlation >= exact_correlations.nlargest(top_k).min() - 1e-9
        )
    assert np.mean(hits) >= 0.9


def filter_eligible_returns(returns: pd.DataFrame) -> pd.DataFrame:
    return returns[(returns.count(axis=1) >= 40) & (returns.nunique(axis=1) > 1)]


@pytest.mark.query("correlated_peers")
def test_correlated_peers_has_high_recall(result, data_dir):
    returns = filter_eligible_returns(recent_returns(data_dir)).fillna(0)
    assert_high_peer_recall(result.to_pandas(), returns)


@pytest.mark.parametrize("distinct, copies", [(2, 0), (1, 9), (600, 300)])
def test_correlated_peers_handles_random_and_duplicate_series(
    strained, distinct, copies
):
    series = np.random.default_rng(0).normal(size=(distinct, 30))[
        [*range(distinct), *[0] * copies]
    ]
    series -= series.mean(axis=1, keepdims=True)
    returns = pd.DataFrame(
        series / np.linalg.norm(series, axis=1, keepdims=True)
    ).rename(index=str)
    vectors = strained.createDataFrame(
        list(zip(returns.index, returns.values.tolist())), ["ticker", "shape"]
    )
    assert_high_peer_recall(correlated_peers(vectors, cell_size=16).toPandas(), returns)


def count_matches_per_tile(monkeypatch, module: str) -> list[int]:
    """Patch ``tile`` in the module and return a list that records each tile's joined row count."""
    tile_sizes = []

    def tile_spy(*args):
        left, right, join_keys = tile(*args)
        counts = (
            left.groupBy(join_keys)
            .count()
            .join(
                right.groupBy(join_keys).count().withColumnRenamed("count", "other"),
                join_keys,
            )
        )
        tile_sizes.extend(
            size for (size,) in collect_sorted(counts.selectExpr("count * other"))
        )
        return left, right, join_keys

    monkeypatch.setattr(f"{module}.tile", tile_spy)
    return tile_sizes


def test_peer_search_uses_small_tiles_and_prunes_most_pairs(
    spark, data_root, monkeypatch
):
    tile_sizes = count_matches_per_tile(monkeypatch, "lotfolio.models.peers")
    data_dir = data_root / "sf0.1"
    returns = filter_eligible_returns(recent_returns(data_dir)).fillna(0)
    assert_high_peer_recall(
        shares.correlated_peers(spark, data_dir).toPandas(), returns
    )
    assert (
        sum(tile_sizes) < 0.35 * len(returns) ** 2
        and max(tile_sizes) < 0.05 * len(returns) ** 2
    )


def test_candidate_pair_fraction_decreases_with_ticker_count(spark, monkeypatch):
    tile_sizes = count_matches_per_tile(monkeypatch, "lotfolio.models.peers")
    fractions, rng = [], np.random.default_rng(1)
    for num_tickers in (2000, 16_000):
        series = np.repeat(
            rng.normal(size=(num_tickers // 10, 60)), 10, axis=0
        ) + 0.6 * rng.normal(size=(num_tickers, 60))
        series /= np.linalg.norm(series, axis=1, keepdims=True)
        vectors = spark.createDataFrame(
            pa.table(
                {"ticker": list(map(str, range(num_tickers))), "shape": list(series)}
            )
        )
        same_sector_peers = correlated_peers(vectors).where(
            "int(ticker) DIV 10 = int(peer) DIV 10"
        )
        assert same_sector_peers.count() > 0.99 * 5 * num_tickers
        fractions.append(sum(tile_sizes) / num_tickers**2)
        tile_sizes.clear()
    assert fractions[1] < fractions[0] / 3


def test_similar_accounts_bounds_tile_size_under_skew(strained, monkeypatch):
    tile_sizes = count_matches_per_tile(monkeypatch, "lotfolio.operators.relational")
    shared_holdings = strained.range(140 * 6).selectExpr(
        "id DIV 6 AS account_id", "string(id % 6) AS asset"
    )
    extra_holdings = strained.range(80 * 2, 140 * 2).selectExpr(
        "id DIV 2", "concat('extra', id)"
    )
    pairs = similar_accounts(
        shared_holdings.union(extra_holdings).selectExpr("*", "1 AS quantity")
    )
    assert pairs.count() == 80 * 79 // 2 + 80 * 60
    assert max(tile_sizes) < 80 * 60 / 8


@pytest.mark.query("return_factors")
def test_return_factors_match_principal_components(result, data_dir):
    returns = filter_eligible_returns(recent_returns(data_dir))
    result = result.to_pandas().set_index("ticker").sort_index()
    eigenvalues, eigenvectors = np.linalg.eigh(returns.fillna(0).T.corr().values)
    loadings = (eigenvectors * np.sqrt(np.abs(eigenvalues)))[:, :-4:-1]

    assert result.return_days.to_dict() == returns.count(axis=1).to_dict()
    assert result.filter(like="loading").values == pytest.approx(
        loadings * np.sign(loadings.sum(axis=0)), abs=1e-9
    )
    assert result.explained.values == pytest.approx((loadings**2).sum(axis=1))
