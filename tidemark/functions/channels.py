"""Acquisition channel of a campaign.

A campaign's channel follows from its marketing source group and its budget's
source group through ordered rules; the first rule that holds wins. Text is
compared exactly (case and spaces matter), and a NULL source group matches no
rule, so it passes through as NULL. Rules and the lump list are data, so a
caller can pass its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChannelRule:
    """``label`` applies when the group is in ``groups`` (or, with
    ``negate``, not in them) and, when ``budgets`` is given, the budget source
    group is in ``budgets``."""

    label: str
    groups: tuple[str, ...]
    budgets: tuple[str, ...] | None = None
    negate: bool = False


# The channel rules, in the order they are tried: (label, source groups,
# required budget source groups). The last rule matches any group outside its
# list; groups in that list (and NULL) keep their own name.
CHANNEL_RULES: tuple[ChannelRule, ...] = (
    ChannelRule(
        "Internet - Advertising",
        ("Affiliate", "Search Engine", "Web-Other", "Banner Ads", "Banner Campaigns",
         "Gaming", "Health", "ISP/Portal", "Network", "Shopping"),
    ),
    ChannelRule(
        "Internet - Base",
        ("Advocate Center", "Base", "Internet-Base", "Internet", "Internet FB", "SponsorThon"),
    ),
    ChannelRule("Magazine/Newspaper", ("Magazine", "Newspaper")),
    ChannelRule("Rented List", ("Rented Email List", "Rented List")),
    ChannelRule(
        "TV/Radio",
        ("Broadcast", "Cable", "Radio", "Radio FB", "Satellite", "Spot", "Syndicated", "TV-Other"),
    ),
    ChannelRule("Social Media", ("Social Media", "Social Network")),
    ChannelRule("Door to Door", ("Face to Face",), budgets=("Door to Door",)),
    ChannelRule("Face to Face", ("Face to Face",)),
    ChannelRule("Waiting Child", ("House List",), budgets=("Child Waiting",)),
    ChannelRule(
        "Other Misc",
        ("None", "House List", "Inbound Call", "Event Marketing"),
        negate=True,
    ),
)

# Minor channels that reports fold into 'Other'.
LUMPED_CHANNELS: tuple[str, ...] = (
    "Door to Door",
    "Inbound Call",
    "Other Misc",
    "TV/Radio",
    "Magazine/Newspaper",
    "Social Media",
    "Rented List",
)


def _rule_condition(rule: ChannelRule, group: Column, budget: Column) -> Column:
    cond = group.isin(*rule.groups)
    if rule.negate:
        cond = ~cond
    if rule.budgets is not None:
        cond = cond & budget.isin(*rule.budgets)
    return cond


def classify_channel(
    group: Column | str,
    budget: Column | str,
    rules: Sequence[ChannelRule] = CHANNEL_RULES,
) -> Column:
    """CASE WHEN over ``rules``; a group no rule claims is returned unchanged.

    Under SQL logic a NULL group makes every condition unknown, so the result
    is the group itself, NULL.
    """
    g = F.col(group) if isinstance(group, str) else group
    b = F.col(budget) if isinstance(budget, str) else budget
    expr = None
    for rule in rules:
        cond = _rule_condition(rule, g, b)
        expr = F.when(cond, F.lit(rule.label)) if expr is None else expr.when(cond, F.lit(rule.label))
    return g if expr is None else expr.otherwise(g)


def lump_channel(channel: Column | str, lumped: Iterable[str] = LUMPED_CHANNELS) -> Column:
    """Fold the listed minor channels into ``'Other'``; NULL stays NULL."""
    c = F.col(channel) if isinstance(channel, str) else channel
    return F.when(c.isin(*lumped), F.lit("Other")).otherwise(c)
