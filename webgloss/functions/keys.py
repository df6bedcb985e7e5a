"""Host and URL keys in SURT form (Sort-friendly URI Reordering Transform).

``blog.kalo.test`` has the host key ``test,kalo,blog``. With the labels reversed, all hosts under
one domain sort next to each other, so a subdomain search is a prefix scan. A URL key is the host
key, ``)``, and the unmodified path and query: ``test,kalo)/README?page=2``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from webgloss.functions.text import Text, first_match, substring_before_any

_LABEL = r"[a-z0-9_\-\x{80}-\x{10FFFF}]++"
_VALID_HOST = (
    r"(?s)^(?:.*@)?+\.*+"  # userinfo and leading dots
    rf"(?:www\.(?={_LABEL}\.{_LABEL}))?+"  # strip "www." only if at least two labels remain
    rf"({_LABEL}(?:\.{_LABEL})*+)"
    r"\.*+(?::[0-9]++)?\z"  # trailing dots and port
)
_NON_DEFAULT_PORT = r":(?!80\z|443\z)[0-9]++\z"


def _after_scheme(url: Text) -> Column:
    """Return the text after the first ``://``, or null if there is none."""
    return F.when(F.contains(url, F.lit("://")), F.substr(url, F.instr(url, "://") + 3))


def authority(url: Text) -> Column:
    """Extract the text after ``://`` (or from the start) up to the next ``/``, ``?`` or ``#``."""
    return substring_before_any(F.coalesce(_after_scheme(url), url), "/?#")


def extract_raw_domain(url: Text) -> Column:
    """Extract the raw text between ``://`` and the next ``/``, or null if there is no scheme."""
    return substring_before_any(_after_scheme(url), "/")


def host_name(authority: Text) -> Column:
    """Lowercase the authority and strip its userinfo and port."""
    return F.regexp_replace(
        F.substring_index(F.lower(authority), "@", -1), r":[0-9]++\z", ""
    )


def without_www(domain: Text) -> Column:
    return F.regexp_replace(domain, r"^www\.", "")


def strip_outer_dots(domain: Text) -> Column:
    return F.btrim(domain, F.lit("."))


def has_host_key(authority: Text) -> Column:
    return F.lower(authority).rlike(_VALID_HOST)


def host_key(authority: Text) -> Column:
    """Build the host key for a domain or authority, appending any port other than 80 or 443.

    Returns null if a label is empty or contains an ASCII character other than a letter, a digit,
    ``-`` or ``_``.
    """
    labels = F.split(first_match(F.lower(authority), _VALID_HOST), r"\.")
    has_colon = F.contains(authority, F.lit(":"))
    port = F.when(
        has_colon, F.regexp_extract(authority, _NON_DEFAULT_PORT, 0)
    ).otherwise("")
    return F.concat(F.array_join(F.reverse(labels), ","), port)


def path_and_query(url: Text) -> Column:
    """Extract the unmodified path (``/`` if empty) and query, dropping the fragment."""
    return F.regexp_replace(
        substring_before_any(F.coalesce(_after_scheme(url), url), "#"),
        r"^[^/?]*+/?+",
        "/",
    )


def url_key(url: Text, host: Column | None = None) -> Column:
    """Build the URL key, or null for an invalid host. Pass ``host`` to reuse a host key."""
    host = host_key(authority(url)) if host is None else host
    return F.concat(host, F.lit(")"), path_and_query(url))


def host_key_from_url_key(key: Text) -> Column:
    return F.substring_index(key, ")", 1)


def tld_from_host_key(key: Text) -> Column:
    return F.substring_index(key, ",", 1)
