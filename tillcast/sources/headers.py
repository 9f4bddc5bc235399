"""Column name normalization for files from point-of-sale systems and pandas or R workflows."""

import re
from collections.abc import Collection

from tillcast.schema import COLUMN_TYPES

# Headers that differ from the canonical column names by more than case.
HEADER_ALIASES = {
    "DAY": "day_no",
    "numBaskets": "line_count",
    "weekOf": "week_of",
    "week": "week_label",
    "eggPurchase_week0": "egg_week0",
    "eggPurchase_week1": "egg_week1",
    "eggPurchase_week2": "egg_week2",
    "eggPurchase_week3": "egg_week3",
    "avgBasketLoyaltyDiscount": "avg_basket_discount",
    "avgSpendAmtPerBasket": "avg_basket_spend",
}


def column_name(header: str) -> str:
    """Return the canonical column name for a header. Unknown headers are returned unchanged."""
    return (
        header.lower()
        if header.lower() in COLUMN_TYPES
        else HEADER_ALIASES.get(header, header)
    )


def resolve_header_aliases(
    formula_text: str, existing_cols: Collection[str] = ()
) -> str:
    """Replace the headers in a formula with canonical names, except those in ``existing_cols``."""
    return re.sub(
        r"\w+",
        lambda m: m[0] if m[0] in existing_cols else column_name(m[0]),
        formula_text,
    )
