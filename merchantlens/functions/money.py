"""The installment profit model as column arithmetic.

For a group with revenue ``R`` the model bills ``R``, loses part of it to
defaulting plans and pays for the goods out of the billed amount:

* ``revenue_collected = R * (1 - p) + R * p * share_paid`` for installment plans, ``R`` for cash;
* ``cost_of_goods = R * (1 - gross_margin)``;
* ``net_profit = revenue_collected - cost_of_goods``;
* ``profit_margin = net_profit / R`` when ``R > 0``, else ``0.0``.

``p`` is the flat default rate, or under the compounded variant the chance that
a plan of ``n`` months defaults at least once, ``1 - (1 - rate) ** n``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Model constants: flat default rate of installment plans, share of the
# revenue a defaulter still pays, and gross margin on the goods sold.
DEFAULT_RATE = 0.229
SHARE_PAID_ON_DEFAULT = 0.5
GROSS_MARGIN = 0.25


def is_installment(installments) -> Column:
    """True for plans longer than one month; zero, one, negatives and NULL are cash. Never NULL."""
    return F.coalesce(_col(installments) > F.lit(1), F.lit(False))


def compounded_default_probability(installments, rate: float = DEFAULT_RATE) -> Column:
    """Chance that a plan defaults in at least one of its months; 0.0 for cash."""
    n = _col(installments)
    return F.when(is_installment(n), F.lit(1.0) - F.pow(F.lit(1.0 - rate), n.cast("double"))).otherwise(F.lit(0.0))


def profit_columns(
    revenue,
    installment_flag,
    default_probability=None,
    *,
    rate: float = DEFAULT_RATE,
    share_paid: float = SHARE_PAID_ON_DEFAULT,
    gross_margin: float = GROSS_MARGIN,
) -> list[Column]:
    """``revenue_collected``, ``cost_of_goods``, ``net_profit`` and ``profit_margin``.

    ``default_probability`` defaults to the flat ``rate``.
    """
    r = _col(revenue)
    p = F.lit(rate) if default_probability is None else _col(default_probability)
    collected = F.when(_col(installment_flag), r * (F.lit(1.0) - p) + r * p * F.lit(share_paid)).otherwise(r)
    cost = r * F.lit(1.0 - gross_margin)
    net = collected - cost
    margin = F.when(r > F.lit(0.0), net / r).otherwise(F.lit(0.0))
    return [
        collected.alias("revenue_collected"),
        cost.alias("cost_of_goods"),
        net.alias("net_profit"),
        margin.alias("profit_margin"),
    ]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c
