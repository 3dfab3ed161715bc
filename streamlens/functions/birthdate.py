"""Birth-date text as written by the person producers.

Accepted forms, all read as UTC unless an offset is given:

* an optionally signed integer (a JSON number or a quoted one): epoch ms;
* ISO-8601 date-time, fraction optional, offset ``+hh:mm``, ``+hhmm`` or
  ``Z``, none meaning UTC;
* a bare date ``yyyy-MM-dd``, meaning UTC midnight;
* RFC 1123 in GMT, such as ``Tue, 15 May 1990 12:00:00 GMT``.

Anything else, including impossible dates such as hour 25 or 30 February,
gives null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_MS_PATTERN = r"^[+-]?[0-9]+\z"
# Years beyond 9999 carry a sign, as Spark writes them.
_DATE = r"^([0-9]{4}|[+-][0-9]{4,6})-[0-9]{2}-[0-9]{2}"
ISO_DATETIME_PATTERN = _DATE + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?\z"
ISO_DATE_PATTERN = _DATE + r"\z"
RFC1123_PATTERN = r"^[A-Z][a-z]{2}, ([0-9]{1,2} [A-Z][a-z]{2} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}) GMT\z"

# Largest magnitude of epoch milliseconds that fits a TIMESTAMP (microseconds in 64 bits).
TIMESTAMP_MAX_MS = 9_223_372_036_854_775


def timestamp_of_ms(ms: Column) -> Column:
    """TIMESTAMP of epoch milliseconds; null where a TIMESTAMP cannot hold them."""
    return F.when(ms.between(-TIMESTAMP_MAX_MS, TIMESTAMP_MAX_MS), F.timestamp_millis(ms))


def parse_birth_date(text: Column | str) -> Column:
    """TIMESTAMP of a birth-date text in one of the accepted forms, else null."""
    s = F.col(text) if isinstance(text, str) else text
    # ISO text: cut the fraction to microseconds, write a missing offset as Z and +hhmm as +hh:mm, then cast.
    iso = F.regexp_replace(s, r"(\.[0-9]{6})[0-9]+", "$1")
    iso = F.regexp_replace(iso, r"([+-][0-9]{2})([0-9]{2})\z", "$1:$2")
    iso = F.when(iso.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})\z"), iso).otherwise(F.concat(iso, F.lit("Z")))
    rfc_body = F.regexp_extract(s, RFC1123_PATTERN, 1)
    return (
        F.when(s.rlike(EPOCH_MS_PATTERN), timestamp_of_ms(s.try_cast("long")))
        .when(s.rlike(ISO_DATETIME_PATTERN), iso.try_cast("timestamp"))
        .when(s.rlike(ISO_DATE_PATTERN), F.concat(s, F.lit("T00:00:00Z")).try_cast("timestamp"))
        .when(
            s.rlike(RFC1123_PATTERN),
            F.try_to_timestamp(F.concat(rfc_body, F.lit(" +0000")), F.lit("d MMM yyyy HH:mm:ss Z")),
        )
    )
