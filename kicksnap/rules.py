"""Size-conversion and merge rules, as one frozen object with two presets.

``INTENDED`` converts sizes the way the pipeline's own comments describe.  ``AS_WRITTEN`` keeps
the behaviour of the original SQL as it runs, so both results can be compared:

* unit flags must match the whole upper-cased label instead of appearing anywhere in it;
* backslashes in the patterns were lost, so the kids token never matches and the decimal point
  of a number is any one character;
* numbers are read with no decimal places, rounding half up, before and after the chart lookup;
* a UK or EU guess made from the brand or from the 31-52 range never reaches the lookup;
* a bare number keeps every EU, UK and centimetre match rather than the first system that matches;
* the centimetre band compares doubles instead of exact decimals;
* staging merges on (brand, id) instead of the snapshot key.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Retailer URL fragments that fix the brand, checked in this order on the lower-cased URL.
BRAND_URL_PATTERNS = (
    ("://www.nike.", "nike"),
    ("://www.adidas.", "adidas"),
    ("://atmos.ph/collections/new-balance/", "newbalance"),
    ("://worldbalance.", "worldbalance"),
    ("://www.asics.", "asics"),
    ("://www.hoka.", "hoka"),
)

# Brands whose bare size numbers are UK sizes.
UK_SIZED_BRANDS = ("asics", "hoka")


@dataclass(frozen=True)
class Rules:
    name: str = "intended"
    flag_search: bool = True            # unit flags found anywhere in the label (else whole label)
    escaped_patterns: bool = True       # kids token works and the decimal point is a literal '.'
    size_scale: int = 1                 # decimal places kept when a size number is read
    operand_follows_system: bool = True  # brand and range guesses feed the UK / EU lookup
    first_system_wins: bool = True      # a bare number uses the first of EU, UK, CM that matches
    exact_cm_band: bool = True          # centimetre band compared as exact decimals
    staging_key_is_dwid: bool = True    # staging merged on dwid (else on brand and id)
    cm_tolerance: float = 0.1
    eu_range: tuple[int, int] = (31, 52)
    uk_sized_brands: tuple[str, ...] = UK_SIZED_BRANDS
    brand_url_patterns: tuple[tuple[str, str], ...] = BRAND_URL_PATTERNS

    def with_(self, **changes) -> "Rules":
        return replace(self, **changes)


INTENDED = Rules()

AS_WRITTEN = Rules(
    name="as_written",
    flag_search=False,
    escaped_patterns=False,
    size_scale=0,
    operand_follows_system=False,
    first_system_wins=False,
    exact_cm_band=False,
    staging_key_is_dwid=False,
)
