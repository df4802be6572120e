"""Text expressions: word tokens, URL encoding, display strings, profile labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_tokens(text) -> Column:
    """Distinct lower-cased tokens of a text; NULL text gives an empty array."""
    runs = F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)
    return F.coalesce(F.array_distinct(F.transform(runs, lambda t: F.lower(t))),
                      F.array().cast("array<string>"))


def form_encode(text) -> Column:
    """HTML form encoding over UTF-8 (``r&d`` -> ``r%26d``, space -> ``+``)."""
    return F.url_encode(_col(text))


def snippet(text, n: int = 100, missing: str = "No description available") -> Column:
    """The first ``n`` code points plus ``...`` when longer; a fixed text for NULL."""
    c = _col(text)
    return (F.when(c.isNull(), F.lit(missing))
            .when(F.char_length(c) > n, F.concat(F.substring(c, 1, n), F.lit("...")))
            .otherwise(c))


def author_line(authors) -> Column:
    """Authors joined with ``", "``; NULL elements are skipped, a NULL list stays NULL."""
    return F.array_join(_col(authors), ", ")


def profile_token(key, salt: str = "") -> Column:
    """An 8-character URL-safe label: Base64 of SHA-256(salt + key), ``+/`` -> ``-_``.

    48 bits of a hash: stable per key, but two keys may share a label.
    """
    digest = F.unhex(F.sha2(F.concat(F.lit(salt), _col(key).cast("string")), 256))
    return F.substring(F.translate(F.base64(digest), "+/", "-_"), 1, 8)


def trim_unicode_space(text) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")


def cleaned_url(url) -> Column:
    """An address without what share links and mobile pages change: surrounding
    space, query, fragment, final slashes, case of scheme and host, and a host
    beginning with ``m.`` instead of ``www.``.  NULL without ``://``."""
    bare = F.regexp_replace(F.regexp_replace(trim_unicode_space(url), r"(?s)[?#].*", ""), r"/+\z", "")
    site = r"(?s)^.*?://[^/]*"
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, site, 0)), r"(?s)^(.*?://)m\.", "$1www.")
    return F.when(bare.contains("://"), F.concat(host, F.regexp_replace(bare, site, "")))


def utc_date(ts) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_hour_start(ts) -> Column:
    """The timestamp truncated to the full UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / F.lit(3600)) * F.lit(3600))


def utc_month(ts) -> Column:
    """The first day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")
