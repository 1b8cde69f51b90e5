"""Gas fees: exact wei arithmetic and its conversion to ETH.

``gas_used * gas_price`` can exceed 64 bits, so the product is taken on
``decimal(20,0)`` operands, which gives an exact ``decimal(38,0)``. Sums stay in
wei and are converted last; dividing per row first would lose fees below the
sixth decimal.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

WEI_PER_ETH = Decimal(10**18)
_WIDE = "decimal(20,0)"


def fee_wei(gas_used: Column, gas_price: Column) -> Column:
    """Exact fee in wei as ``decimal(38,0)``; NULL if either factor is NULL."""
    return (gas_used.cast(_WIDE) * gas_price.cast(_WIDE)).cast("decimal(38,0)")


def wei_to_eth(wei: Column) -> Column:
    """Wei to ETH as a double."""
    return wei.cast("double") / F.lit(1e18)


def wei_to_eth_6dp(wei: Column) -> Column:
    """Wei to ETH rounded half-up to six decimals, as ``decimal(18,6)``.

    The decimal division rounds half-up into scale 6, so an exact tie such
    as 0.0001245 ETH becomes 0.000125.
    """
    return (wei / F.lit(WEI_PER_ETH).cast("decimal(19,0)")).cast("decimal(18,6)")
