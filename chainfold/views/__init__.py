"""Views that derive the current state of each app from its events.

Every view is a function of a ``Catalog``. "Latest" means the highest block height, with ties broken
by the highest log id. Null ids never match, and follow-up events are included whether they were
logged before or after the event they refer to.
"""

from chainfold.plans.catalog import VIEWS
from chainfold.views import (
    activity,
    bridge,
    escrow,
    games,
    lottery,
    market,
    nfts,
    players,
    pools,
    system,
    tokens,
    wallets,
)

__all__ = [
    "VIEWS",
    "activity",
    "bridge",
    "escrow",
    "games",
    "lottery",
    "market",
    "nfts",
    "players",
    "pools",
    "system",
    "tokens",
    "wallets",
]
