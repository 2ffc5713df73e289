"""Business rules for documents and article families."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    datediff,
    lit,
    substring,
    translate,
    try_element_at,
    upper,
    when,
    year,
)

from ledgerstar.functions.text import WHITESPACE, quoted

# Matches a delivery note reference in a line description, e.g. "LIVREES PAR BL N° 77".
DELIVERY_NOTE_PATTERN = rf"(?i)LIVREES?{WHITESPACE}++PAR{WHITESPACE}++BL{WHITESPACE}*+(?:N°?)?{WHITESPACE}*+([0-9]++)"

# An accounting category whose first word is "achats" marks a purchase.
PURCHASE_CATEGORY_PATTERN = r"(?i)^achats(?![\p{L}\p{Nd}_])"

# Fallback family for each sub-family label, used when the ERP leaves the family blank.
FAMILY_BY_SUB_FAMILY = {
    "THERMODUR FINITION": "FABR",
    "DECOUPE A PARTIR PLAQUES MOULEES": "FABR",
    "THERMOPLASTIQUE FINITION": "FABR",
    "NEGOCE ET FINITION DECOUPE": "FABR",
    "COLLECTION": "ACHA",
    "PLAQUES MOULEES POUR LA NEGOCE": "NEGO",
}

SHIPPING_CODE_LENGTH = 20

# The ERP represents a missing date with a sentinel date in this year.
SENTINEL_YEAR = 1900


def delivery_note_in(description: str) -> Column:
    """Extract the first delivery note number from a description as a string; null if there is none."""
    expr = quoted(description)
    pattern = f"r'{DELIVERY_NOTE_PATTERN}'"
    return F.expr(
        f"IF({expr} RLIKE {pattern}, regexp_extract({expr}, {pattern}), NULL)"
    )


def is_purchase_category(category: str) -> Column:
    return col(quoted(category)).rlike(PURCHASE_CATEGORY_PATTERN)


def infer_family(sub_family: Column) -> Column:
    """Look up the family for a sub-family label; null if the label is unmapped."""
    map_args = [lit(value) for pair in FAMILY_BY_SUB_FAMILY.items() for value in pair]
    return try_element_at(create_map(*map_args), sub_family)


def shipping_code(label: str) -> Column:
    """Derive a short code from a shipping mode label: ``Fret aérien`` becomes ``FRET_AÉRIEN``."""
    return substring(translate(upper(quoted(label)), " ", "_"), 1, SHIPPING_CODE_LENGTH)


def lead_time_days(order_date: str, delivery_date: str) -> Column:
    """Return the calendar days from order to delivery; null if either date is null or a sentinel."""
    has_valid_dates = (year(order_date) > SENTINEL_YEAR) & (
        year(delivery_date) > SENTINEL_YEAR
    )
    return when(has_valid_dates, datediff(delivery_date, order_date))
