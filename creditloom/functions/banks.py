"""Rule-based normalization of major bank names."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

from creditloom.functions.text import any_of

# Canonical bank names and the substrings that identify them. The first matching entry wins.
BANK_FRAGMENTS = {
    "CHASE": ("CHAS",),
    "BANK OF AMERICA": ("BANK OF AMERICA", "BANKOFAMERICA", "BANKOF AMERICA"),
    "WELLS FARGO": ("WELLS FARGO",),
    "PNC": ("PNC",),
    "WACHOVIA": ("WACHOVIA",),
    "WOODFOREST NATIONAL BANK": ("WOODFOREST",),
    "CITI": ("CITI",),
}


def match_bank_name(upper_name: Column) -> Column:
    """Return the canonical form of an upper-cased bank name, or null if no rule matches."""
    return coalesce(
        *(
            when(any_of(upper_name.contains(fragment) for fragment in fragments), bank)
            for bank, fragments in BANK_FRAGMENTS.items()
        )
    )


def normalize_bank_name(upper_name: Column) -> Column:
    """Normalize an upper-cased bank name, leaving unmatched names unchanged."""
    return coalesce(match_bank_name(upper_name), upper_name)
