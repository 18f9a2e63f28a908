"""Views of recent activity across apps."""

from chainfold.operators.spans import RECENT_WINDOWS, Trailing
from chainfold.plans.catalog import Catalog, trailing_view
from chainfold.views.pools import TOTAL_FEE_TERMS


@trailing_view
def trailing_activity(catalog: Catalog) -> Trailing:
    """Count and sum swaps, fees and bridge deposits per contract and trailing window."""
    events = catalog.events("pool_swap", "pool_fee", "bridge_deposit")
    amount_terms = {"total": ["coalesce(amount_in, amount)", *TOTAL_FEE_TERMS]}
    return Trailing(
        events,
        ["event_table", "contract_id"],
        amount_terms,
        RECENT_WINDOWS,
        "event_count",
    )
