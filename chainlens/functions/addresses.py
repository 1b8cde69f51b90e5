"""Wallet text to 20-byte addresses, addresses back to text, and page links."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ADDRESS_BYTES = 20

# Web pages the collection report links to: the marketplace's collection page
# on base and the chain explorer's address page.
MARKETPLACE_URL = "https://opensea.io/assets/base/"
MARKETPLACE_LABEL = "View on OpenSea"
EXPLORER_URL = "https://basescan.org/address/"

_HEX40 = re.compile(r"[0-9a-fA-F]{40}")

# Addresses that hold nothing: the all-zero address tokens are minted from
# (and burnt to) and the conventional burn address 0x…dead.
ZERO_ADDRESS = bytes(20)
DEAD_ADDRESS = bytes.fromhex("000000000000000000000000000000000000dead")


def parse_wallet(text: str) -> bytes:
    """Parse a typed wallet address into its 20 bytes.

    Surrounding spaces and tabs and one leading ``0x``/``0X`` are removed; the
    rest must be exactly 40 hex digits in any case. Anything else raises
    ``ValueError`` rather than silently matching nothing.
    """
    if not isinstance(text, str):
        raise ValueError(f"wallet must be text, got {type(text).__name__}")
    body = text.strip(" \t")
    if body[:2] in ("0x", "0X"):
        body = body[2:]
    if not _HEX40.fullmatch(body):
        raise ValueError(f"not a 20-byte hex address: {text!r}")
    return bytes.fromhex(body)


def wallet_from_text(text: Column) -> Column:
    """Column form of :func:`parse_wallet`: the address bytes, or NULL if invalid."""
    trimmed = F.regexp_replace(text, r"^[ \t]+|[ \t]+$", "")
    body = F.regexp_replace(trimmed, r"^0[xX]", "")
    valid = body.rlike(r"^[0-9a-fA-F]{40}$")
    return F.when(valid, F.unhex(body))


def address_text(addr: Column) -> Column:
    """An address as text: ``0x`` followed by lowercase hex."""
    return F.concat(F.lit("0x"), F.lower(F.hex(addr)))


def html_link(url: Column, label: Column) -> Column:
    """An HTML anchor with ``url`` as target and ``label`` as text."""
    return F.format_string('<a href="%s" target="_blank">%s</a>', url, label)


def marketplace_link(contract: Column) -> Column:
    """Link to the collection's marketplace page, labelled 'View on OpenSea'."""
    return html_link(F.concat(F.lit(MARKETPLACE_URL), address_text(contract)),
                     F.lit(MARKETPLACE_LABEL))


def explorer_link(contract: Column) -> Column:
    """Link to the chain explorer's page of the address, labelled with its hex text."""
    text = address_text(contract)
    return html_link(F.concat(F.lit(EXPLORER_URL), text), text)
