"""Text helpers that follow the warehouse's string comparison semantics."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import rtrim, upper


def normalize_text(text: Column | str) -> Column:
    """Upper-case the text and trim trailing spaces to match the warehouse's string equality."""
    return upper(rtrim(text))


def quoted(name: str) -> str:
    """Quote a column or path name as a single identifier, even with dots or special characters."""
    return "`" + name.replace("`", "``") + "`"


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)
