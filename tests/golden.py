"""A small hand-made set of chain rows with results worked out by hand.

All rows are invented for the tests. ``A(n)`` is the integer n as a 20-byte
big-endian address and ``H(n)`` the same as a 32-byte hash. The wallet under
test is ``W = A(170)``; ``X`` and ``Y`` are counterparties.
"""

from __future__ import annotations

import datetime as dt

from chainlens.sources.tables import SCHEMAS, tables_from_frames


def A(n: int) -> bytes:
    return n.to_bytes(20, "big")


def H(n: int) -> bytes:
    return n.to_bytes(32, "big")


W, X, Y = A(170), A(187), A(204)
C1, C2, C3, C4 = A(1001), A(1002), A(1003), A(1004)
NATIVE, WETH, USDC = A(0), A(2001), A(2002)
WALLET_TEXT = "0x" + W.hex()
AS_OF = dt.date(2024, 3, 31)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def _rows(schema_name, cols, rows):
    names = [f.name for f in SCHEMAS[schema_name].fields]
    out = []
    for r in rows:
        d = dict(zip(cols, r))
        out.append(tuple(d.get(n) for n in names))
    return out


def transactions_rows():
    spec = [
        (1, "2024-02-28 23:59:59", W, X, 21000, 1000000000),
        (2, "2024-02-29 00:00:00", W, X, 100000, 10000000000),
        (3, "2024-03-01 10:00:30", W, X, 200000, 10000000000),
        (4, "2024-03-02 11:00:00", X, W, 100000, 10000000000),
        (5, "2024-03-03 09:00:00", W, X, 100000, 10000000000),
        (6, "2024-03-03 12:00:00", W, X, 300000, 10000000000),
        (7, "2024-03-05 08:00:00", W, W, 124500, 1000000000),
        (8, "2024-03-06 08:00:00", W, None, 50500, 1000000000),
        (9, "2024-03-06 09:00:00", X, Y, 21000, 1000000000),
    ]
    return [dict(hash=H(h), block_time=ts(t), block_date=ts(t).date(), **{"from": f, "to": to},
                 gas_used=g, gas_price=p, success=True, type="eip1559") for h, t, f, to, g, p in spec]


def transfer_rows():
    spec = [
        ("traces", "2024-03-01 10:00:30", W, X, True),
        ("traces", "2024-03-01 10:00:30", W, X, False),
        ("traces", "2024-03-02 11:00:00", X, W, True),
        ("traces", "2024-03-02 11:00:00", X, W, None),
        ("erc20_transfers", "2024-03-01 10:00:30", W, X, None),
        ("erc20_transfers", "2024-03-04 10:00:00", Y, W, None),
        ("erc721_transfers", "2024-02-28 23:59:59", W, X, None),
        ("erc721_transfers", "2024-03-01 10:00:30", X, W, None),
        ("erc721_transfers", "2024-03-02 11:00:00", W, X, None),
        ("erc721_transfers", "2024-03-02 11:00:00", W, X, None),
        ("erc721_transfers", "2024-03-05 08:00:00", W, W, None),
        ("erc1155_single", "2024-03-02 11:00:00", W, Y, None),
        ("erc1155_single", "2024-03-03 09:00:00", X, Y, None),
        ("erc1155_batch", "2024-03-04 10:00:00", W, Y, None),
    ]
    out = {}
    for i, (table, t, f, to, ok) in enumerate(spec):
        if table == "traces":
            row = dict(tx_hash=H(100 + i), block_time=ts(t), block_date=ts(t).date(),
                       trace_address="", call_type="call", success=ok)
        else:
            row = dict(contract_address=A(3000), evt_tx_hash=H(100 + i), evt_index=i,
                       evt_block_time=ts(t), evt_block_date=ts(t).date())
        row.update({"from": f, "to": to})
        out.setdefault(table, []).append(row)
    return out


TRADES = [
    # id, chain, time, tx, contract, token, seller, buyer, currency, amount_original, amount_usd
    ("t1", "base", "2024-02-29 00:00:00", 2, C2, "9", X, W, NATIVE, 1.0, 2000.0),
    ("t2", "base", "2024-03-01 10:00:30", 3, C1, "1", X, W, NATIVE, 1.0, 2000.0),
    ("t3", "base", "2024-03-01 10:00:30", 3, C3, "2", X, W, WETH, 0.5, 1000.0),
    ("t4", "base", "2024-03-02 11:00:00", 4, C1, "1", W, X, NATIVE, 2.0, 4000.0),
    ("t5", "base", "2024-03-03 09:00:00", 5, C1, "1", X, W, NATIVE, 1.5, 3000.0),
    ("t6", "base", "2024-03-03 12:00:00", 6, C1, "1", W, Y, WETH, 3.0, 7500.0),
    ("t7", "base", "2024-03-04 10:00:00", 10, C3, "2", W, Y, USDC, 500.0, 500.0),
    ("t8", "base", "2024-03-05 08:00:00", 7, C4, "5", W, W, NATIVE, 1.0, 2000.0),
    ("t9", "base", "2024-03-07 10:00:00", 11, C2, "9", W, X, NATIVE, 2.0, 4000.0),
    ("t10", "base", "2024-03-08 10:00:00", 12, C4, "6", X, W, NATIVE, 1.0, 2000.0),
    ("t11", "base", "2024-03-08 10:00:45", 13, C4, "6", W, Y, NATIVE, 0.5, 1000.0),
    ("t12", "ethereum", "2024-03-02 11:00:00", 14, C1, "1", W, X, NATIVE, 9.0, 18000.0),
]


def trade_rows(trades=TRADES):
    out = []
    for i, (tid, chain, t, tx, c, tok, s, b, ccy, amt, usd) in enumerate(trades):
        out.append(dict(blockchain=chain, project="market_a", project_version="1",
                        block_time=ts(t), block_date=ts(t).date(), block_number=i,
                        tx_hash=H(tx), sub_tx_trade_id=i, trade_type="single_item_trade",
                        token_standard="erc721", nft_contract_address=c, token_id=tok,
                        number_of_items=1, seller=s, buyer=b, currency_contract=ccy,
                        amount_original=amt, amount_usd=usd))
    return out


PRICES = [
    ("base", WETH, "WETH", "2024-02-29 00:00:00", 2000.0),
    ("base", WETH, "WETH", "2024-03-01 10:00:00", 2000.0),
    ("base", WETH, "WETH", "2024-03-02 11:00:00", 2000.0),
    ("base", WETH, "WETH", "2024-03-03 09:00:00", 2000.0),
    ("base", WETH, "WETH", "2024-03-03 12:00:00", 2500.0),
    ("base", WETH, "WETH", "2024-03-04 10:00:00", 2000.0),
    ("base", WETH, "WETH", "2024-03-05 08:00:00", 0.0),
    ("base", WETH, "WETH", "2024-03-07 09:59:00", 2000.0),
    ("base", WETH, "WETH", "2024-03-08 10:00:00", 2000.0),
    ("base", USDC, "USDC", "2024-03-07 10:00:00", 1.0),
    ("ethereum", WETH, "WETH", "2024-03-07 10:00:00", 2000.0),
]


def price_rows(prices=PRICES):
    return [dict(blockchain=c, contract_address=a, symbol=s, decimals=18, minute=ts(m), price=p)
            for c, a, s, m, p in prices]


def token_rows():
    return [dict(blockchain="base", contract_address=WETH, symbol="WETH", decimals=18),
            dict(blockchain="base", contract_address=USDC, symbol="USDC", decimals=6),
            dict(blockchain="ethereum", contract_address=NATIVE, symbol="WRONG", decimals=18)]


def collection_rows():
    return [dict(blockchain="base", contract_address=C1, name="Alpha", standard="erc721"),
            dict(blockchain="base", contract_address=C4, name="Delta", standard="erc721"),
            dict(blockchain="ethereum", contract_address=C3, name="Wrong Chain", standard="erc721")]


def frame(spark, name, rows):
    schema = SCHEMAS[name]
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def golden_tables(spark, trades=None, prices=None, collections=None, transactions=None):
    frames = {
        "transactions": frame(spark, "transactions", transactions or transactions_rows()),
        "nft_trades": frame(spark, "nft_trades", trades or trade_rows()),
        "prices": frame(spark, "prices", prices or price_rows()),
        "erc20_tokens": frame(spark, "erc20_tokens", token_rows()),
        "nft_collections": frame(spark, "nft_collections", collections or collection_rows()),
    }
    for table, rows in transfer_rows().items():
        frames[table] = frame(spark, table, rows)
    return tables_from_frames(spark, frames)
