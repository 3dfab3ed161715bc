"""Full-name key of a person."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; a missing part is written ``null``.

    Names are kept exactly as given: no trimming, case folding or Unicode
    normalisation, because the name is a lookup key downstream.
    """
    first = F.col(first) if isinstance(first, str) else first
    last = F.col(last) if isinstance(last, str) else last
    return F.concat(
        F.coalesce(first, F.lit("null")), F.lit(" "), F.coalesce(last, F.lit("null"))
    )
