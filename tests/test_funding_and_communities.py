"""Trails of funders, wash trades, shared buyers and monthly cohorts on small hand-made tables."""

import datetime as dt
import random
from collections import Counter

import pytest

from chainlens.operators.trails import trail_ends
from chainlens.plans import communities
from chainlens.plans.communities import also_bought_collections, wallet_retention
from chainlens.plans.funding import funding_roots, wash_trades
from chainlens.sources.tables import tables_from_frames

T0 = dt.datetime(2024, 1, 1)


def wallet(n):
    return bytes(19) + bytes([n + 1])


def payments(spark, rows):
    """rows: (time, hash number, from, to) with optional value and success."""
    full = [(T0 + dt.timedelta(seconds=r[0]), r[1].to_bytes(32, "big"), wallet(r[2]), None if r[3] is None else wallet(r[3]),
             *(r[4:] or (1, True))) for r in rows]
    return tables_from_frames(spark, {"transactions": spark.createDataFrame(
        full, "block_time timestamp, hash binary, from binary, to binary, value long, success boolean")}).transactions


def roots_by_hand(rows):
    first = {}
    for time, number, source, target, *more in rows:
        if target is not None and target != source and tuple(more or (1, True)) == (1, True):
            first[target] = min(first.get(target, (time, number, source)), (time, number, source))
    out = {}
    for w, (time, _, at) in first.items():
        hops = 1
        while at in first and first[at][0] < time:
            time, _, at = first[at]
            hops += 1
        out[wallet(w)] = (wallet(first[w][2]), wallet(at), hops)
    sizes = Counter(root for _, root, _ in out.values())
    return {w: (*found, sizes[found[1]]) for w, found in out.items()}


@pytest.mark.parametrize("seed", range(4))
def test_funding_roots_follow_trails_of_any_length(spark, seed):
    rng = random.Random(seed)
    rows = [(i, i, i, i + 1) for i in range(90)]  # a chain of 90 steps
    rows += [(5, 500, 100, 101), (5, 501, 101, 100), (5, 499, 102, 100)]  # equal times end a trail
    rows += [(i * 3 % 7, 600 + i, 110 + rng.randrange(20), 110 + rng.randrange(20)) for i in range(60)]
    rows += [(0, 700, 3, 140, 0, True), (0, 701, 3, 141, 1, False), (0, 702, 3, None)]
    rng.shuffle(rows)
    found = funding_roots(payments(spark, rows + rows[:30]))
    assert {bytes(r.wallet): (bytes(r.funder), bytes(r.root), r.hops, r.funded_wallets) for r in found.collect()} == roots_by_hand(rows)


def test_trails_end_in_few_rounds(spark):
    steps = spark.range(1000).selectExpr("id AS node", "if(id = 0, NULL, id - 1) AS next")
    assert {(r.node, r.last, r.steps) for r in trail_ends(steps).collect()} == {(i, 0, i) for i in range(1000)}
    assert trail_ends(steps.limit(0)).count() == 0


def test_wash_trades(spark):
    trades = [  # hash number, token, seller, buyer, standard
        (1, "1", 0, 0, "erc721"), (2, "1", 0, 1, "erc721"), (3, "1", 1, 0, "erc721"), (4, "2", 1, 2, "erc721"), (4, "2", 1, 2, "erc721"),
        (5, "3", 4, 5, "erc721"), (6, "3", 6, 5, "erc721"), (7, "3", 7, 5, "erc721"), (8, "4", 4, 5, "erc1155"), (9, "4", 6, 5, "erc1155"),
        (10, "4", 7, 5, "erc1155"), (11, "9", 8, 9, "erc721"), (12, "9", 9, 10, "erc721"), (13, "9", 12, 13, "erc721")]
    rows = [(n.to_bytes(32, "big"), 0, b"c" * 20, t, wallet(s), wallet(b), std, "base") for n, t, s, b, std in trades]
    frame = spark.createDataFrame(rows, "tx_hash binary, sub_tx_trade_id long, nft_contract_address binary, token_id string, "
                                        "seller binary, buyer binary, token_standard string, blockchain string")
    funded = payments(spark, [(1, 1, 8, 9), (2, 2, 11, 10), (3, 3, 20, 12), (4, 4, 20, 13)])
    found = {int.from_bytes(r.tx_hash, "big"): tuple(r)[2:] for r in wash_trades(
        tables_from_frames(spark, {"nft_trades": frame}).nft_trades, funded).collect()}
    no = (False,) * 5
    assert found == {1: (True, False, False, False, True), 2: (False, True, False, False, True), 3: (False, True, False, False, True), 4: no,
                     5: (False, False, True, False, True), 6: (False, False, True, False, True), 7: (False, False, True, False, True),
                     8: no, 9: no, 10: no, 11: (False, False, False, True, True), 12: no, 13: (False, False, False, True, True)}


def test_a_wallet_that_buys_everywhere_is_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(communities, "BLOCK", 4)
    rng = random.Random(1)
    bought = {(c, 0) for c in range(30)} | {(rng.randrange(30), rng.randrange(1, 25)) for _ in range(200)} | {(40, 99)}
    rows = [(wallet(c), wallet(b), "base") for c, b in bought for _ in range(rng.randint(1, 3))] + [(wallet(1), wallet(99), "ethereum")]
    tables = tables_from_frames(spark, {
        "nft_trades": spark.createDataFrame(rows, "nft_contract_address binary, buyer binary, blockchain string"),
        "nft_collections": spark.createDataFrame([(wallet(3), "base", "Three"), (wallet(4), "ethereum", "Four"), (wallet(5), "base", None)],
                                                 "contract_address binary, blockchain string, name string")})
    buyers = {c: {b for d, b in bought if d == c} for c in range(41)}
    expected = set()
    for c in range(41):
        others = sorted((-len(buyers[c] & buyers[o]), o) for o in range(41) if o != c and buyers[c] & buyers[o])
        expected |= {(c, rank, o, "Three" if o == 3 else "Unknown Collection", len(buyers[c]), len(buyers[o]), -n,
                      -n / len(buyers[c] | buyers[o])) for rank, (n, o) in enumerate(others[:10], 1)}
    found = also_bought_collections(tables.nft_trades, tables.nft_collections).collect()
    assert {(r[0][-1] - 1, r[1], r[2][-1] - 1, *r[3:]) for r in found} == expected and len(found) == len(expected)


def test_retention_lists_months_without_activity(spark):
    day = 86400
    rows = [(0, 1, 0, 5), (10 * day, 2, 0, 5), (100 * day, 3, 0, 5), (0, 4, 1, 5), (40 * day, 5, 2, 5)]
    found = {(str(r.cohort_month), r.months_since): tuple(r)[2:] for r in wallet_retention(payments(spark, rows)).collect()}
    assert found == {("2024-01-01", 0): (2, 2, 1.0), ("2024-01-01", 1): (2, 0, 0.0), ("2024-01-01", 2): (2, 0, 0.0), ("2024-01-01", 3): (2, 1, 0.5),
                     ("2024-02-01", 0): (1, 1, 1.0), ("2024-02-01", 1): (1, 0, 0.0), ("2024-02-01", 2): (1, 0, 0.0)}
    assert wallet_retention(payments(spark, rows).limit(0)).count() == 0
