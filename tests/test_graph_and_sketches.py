"""Trader groups against union-find; sketches against exact counts."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chainlens.operators import graph
from chainlens.operators.graph import connected_components
from chainlens.plans import network, wallets
from chainlens.sources.tables import load_tables


def components_by_hand(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {n: find(n) for n in nodes}
    sizes = Counter(groups.values())
    return {n: (groups[n], sizes[groups[n]]) for n in nodes}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_linked_trader_groups(spark, data_dir, folder):
    t = load_tables(spark, os.path.join(data_dir, folder))
    base = t.nft_trades.where(F.col("blockchain") == "base").select("seller", "buyer").collect()
    nodes = {r[0] for r in base} | {r[1] for r in base}
    want = components_by_hand([(r[0], r[1]) for r in base if r[0] != r[1]], nodes)
    got = {r["wallet"]: (r["group_id"], r["group_size"])
           for r in wallets.linked_trader_groups(t.nft_trades).collect()}
    assert got == want


@pytest.mark.parametrize("task_edges, rounds", [(graph.TASK_EDGES, 0), (50, graph.MAX_ROUNDS)])
def test_components_of_many_random_graphs(spark, monkeypatch, task_edges, rounds):
    """Few edges need no round over the whole graph; more than a task joins at a time give the same components."""
    monkeypatch.setattr(graph, "TASK_EDGES", task_edges)
    monkeypatch.setattr(graph, "MAX_ROUNDS", rounds)
    rng = random.Random(11)
    edges, nodes = [], []
    for number in range(400):
        size = rng.randint(2, 12)
        ids = [number * 100 + i for i in rng.sample(range(100), size)]
        nodes += ids
        edges += [(rng.choice(ids), rng.choice(ids)) for _ in range(rng.randint(1, size + 2))]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node long"),
                               spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(got) == len(nodes)
    assert {r[0]: (r[1], r[2]) for r in got} == components_by_hand(edges, nodes)


@pytest.fixture(scope="module")
def tx(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "sf0.01")).transactions


def test_active_wallets_estimate(tx):
    exact = dict(tx.select(F.to_date("block_time").alias("day"),
                           F.explode(F.array("from", "to")).alias("a"))
                 .where(F.col("a").isNotNull()).groupBy("day")
                 .agg(F.countDistinct("a")).collect())
    est = dict(network.approx_daily_active_wallets(tx).collect())
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        if n < 100:
            assert est[day] == n
        assert abs(est[day] - n) <= 0.10 * n


def test_gas_price_percentiles(tx):
    prices = {}
    for r in tx.where(F.col("gas_price").isNotNull()).select(
            F.to_date("block_time").alias("d"), "gas_price").collect():
        prices.setdefault(r[0], []).append(r[1])
    for r in network.approx_gas_price_percentiles(tx).collect():
        values = sorted(prices[r["day"]])
        n = len(values)
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_counterparty_estimate(tx):
    exact = {r[0]: r[3] for r in wallets.wallet_counterparties(tx).collect()}
    est = dict(network.approx_wallet_counterparties(tx).collect())
    assert est.keys() == exact.keys()
    close = sum(abs(est[w] - n) <= max(0.05 * n, 2) for w, n in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(est[w] - n) <= max(0.15 * n, 3) for w, n in exact.items())


def test_hot_collections(spark, data_dir):
    trades = load_tables(spark, os.path.join(data_dir, "sf0.01")).nft_trades
    base = trades.where(F.col("blockchain") == "base")
    n = base.count()
    exact = dict(base.groupBy("nft_contract_address").count().collect())
    got = dict(network.approx_hot_collections(trades).collect())
    for c, k in exact.items():
        if k >= 0.01 * n:
            assert c in got
        if k < 0.009 * n:
            assert c not in got
    for c, k in got.items():
        assert abs(k - exact[c]) <= 0.001 * n
