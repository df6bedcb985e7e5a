"""Archive-style URL canonicalization, which maps equivalent URLs to the same key.

``keys.url_key`` leaves the path and query unchanged. Web archive indexes normalize further, and
an annotation only matches such an index if its keys follow the same rules:

* surrounding whitespace, tabs, line breaks, the scheme, userinfo and fragment are removed;
* the host is percent-decoded and converted to ASCII (punycode), and empty labels, a ``www``
  or ``www2`` label, and an empty or default port are removed;
* IPv4 addresses use dotted-decimal notation, and IPv6 addresses have their brackets removed;
* percent escapes are decoded repeatedly, then reapplied only where required;
* ``.``, ``..`` and empty segments are resolved, and a trailing slash is removed;
* session IDs are removed, and the remaining query parameters are sorted;
* the result is lowercased.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from webgloss.functions import keys
from webgloss.functions.text import (
    Text,
    empty_to_null,
    let,
    map_lookup,
    trim,
    substring_before_any,
)

DEFAULT_PORTS = {"": "80", "http": "80", "https": "443", "ftp": "21"}

# Session IDs of common web frameworks, as a query parameter and as part of a path.
QUERY_SESSION_ID_PATTERN = (
    r"(?<![^&])(?:(?:jsessionid|phpsessid|sid)=[0-9a-z]{32}|aspsessionid[a-z]{8}=[a-z]{24}"
    r"|cfid=[^&]+&cftoken=[^&]+)(?![^&])"
)
PATH_SESSION_ID_PATTERN = (
    r";jsessionid=[0-9a-z]{32}|/\((?:[0-9a-z]{24}|(?:[a-z]\([0-9a-z]{24}\))++)\)"
)

_SCHEME = r"^([A-Za-z0-9+.-]*+)://"
_IPV6 = r"^\[[0-9a-f:.]++\]\z"
# An IPv4 address has one to four parts, each hexadecimal, octal or decimal.
_IPV4_PART = r"(?:0x[0-9a-f]{1,8}|0[0-7]{0,11}|[1-9][0-9]{0,9})"
_IPV4 = rf"^{_IPV4_PART}(?:\.{_IPV4_PART}){{0,3}}\z"
_ALLOW_UNASSIGNED = 1  # lets Java's IDN encode characters newer than its Unicode tables

# Fast path: most hosts and paths match these patterns and can skip the expensive steps.
_PLAIN_HOST = r"^(?!(?:www)?[0-9])[a-z0-9-]++(?:\.[a-z0-9-]++)++\z"
_PLAIN_PATH = r"^(?:/[\w~-][\w.~-]*+)*+/?\z"
_PRINTABLE_ASCII_HEX = r"(?i:2[1-9a-f]|[3-6][0-9a-f]|7[0-9a-e])"


def clean_url(url: Text) -> Column:
    """Remove surrounding whitespace, embedded tabs and line breaks, and a leading ``//``."""
    return F.regexp_replace(trim(url), r"[\t\r\n]|^//", "")


def _strip_scheme(url: Column) -> Column:
    return F.regexp_replace(url, _SCHEME, "")


def canonical_host_key(url: Column) -> Column:
    """Return the archive-style host key of a cleaned URL, or null if it has no valid host."""
    authority = substring_before_any(_strip_scheme(url), "/?#")
    is_plain = authority.rlike(_PLAIN_HOST)
    return F.when(is_plain, keys.host_key(authority)).otherwise(
        _canonicalize_host(url, authority)
    )


def _canonicalize_host(url: Column, authority: Column) -> Column:
    decoded = F.try_url_decode(keys.host_name(F.regexp_replace(authority, r":\z", "")))
    name = keys.strip_outer_dots(F.regexp_replace(decoded, r"\.{2,}", "."))
    without_www = F.regexp_replace(
        let(name, _to_ascii_host), r"(?i)^www[0-9]*\.(?=.*\.)", ""
    )

    scheme = F.lower(F.regexp_extract(url, _SCHEME, 1))
    port = F.regexp_extract(authority, r":0*([0-9]+)\z", 1)
    is_non_default_port = (port != "") & ~port.eqNullSafe(
        map_lookup(scheme, DEFAULT_PORTS)
    )
    port_suffix = F.when(is_non_default_port, F.concat(F.lit(":"), port)).otherwise("")

    def to_host_key(host: Column) -> Column:
        labels = F.reverse(F.split(F.lower(host), r"\."))
        hostname_key = F.when(
            host.rlike(r"^[A-Za-z0-9_.-]+\z"), F.array_join(labels, ",")
        )
        return hostname_key.when(host.rlike(_IPV6), F.btrim(host, F.lit("[]")))

    return F.concat(let(without_www, to_host_key), port_suffix)


def _to_ascii_host(name: Column) -> Column:
    """Convert an internationalized name to punycode and an IPv4 address to dotted decimal."""
    to_ascii_method = F.lit("java.net.IDN"), F.lit("toASCII")
    punycode = F.try_reflect(*to_ascii_method, name, F.lit(_ALLOW_UNASSIGNED))
    numbers = F.transform(F.split(name, r"\."), _parse_ipv4_part)
    return (
        F.when(name.rlike(r"[^\x00-\x7f]"), punycode)
        .when(name.rlike(_IPV4), F.coalesce(let(numbers, _format_ipv4), name))
        .otherwise(name)
    )


def _parse_ipv4_part(text: Column) -> Column:
    return (
        F.when(text.startswith("0x"), F.conv(F.substring(text, 3, 8), 16, 10))
        .when(text.startswith("0"), F.conv(text, 8, 10))
        .otherwise(text)
        .try_cast("bigint")
    )


def _format_ipv4(numbers: Column) -> Column:
    """Format as dotted decimal. The last number fills the remaining octets; null on overflow."""
    leading = F.slice(numbers, 1, F.size(numbers) - 1)
    last = F.element_at(numbers, -1)
    low_bytes = F.array(
        *(F.shiftright(last, bits).bitwiseAND(255) for bits in (24, 16, 8, 0))
    )
    in_range = F.forall(leading, lambda octet: octet < 256) & (
        last < F.pow(256, 5 - F.size(numbers))
    )
    octets = F.concat(leading, F.slice(low_bytes, F.size(numbers), 4))
    return F.when(in_range, F.array_join(octets.cast("array<string>"), "."))


def canonical_path_and_query(url: Column) -> Column:
    """Return the archive-style path and query of a cleaned URL."""
    path_and_query = F.regexp_replace(
        substring_before_any(_strip_scheme(url), "#"), r"^[^/?]*+/?+", "/"
    )
    plain_path = F.concat(F.lit("/"), F.btrim(F.lower(path_and_query), F.lit("/")))
    return F.when(path_and_query.rlike(_PLAIN_PATH), plain_path).otherwise(
        _canonicalize_path(path_and_query)
    )


def _canonicalize_path(path_and_query: Column) -> Column:
    path = let(F.substring_index(path_and_query, "?", 1), _normalize_percent_encoding)
    query = let(
        F.regexp_extract(path_and_query, r"(?s)\?(.*)", 1), _normalize_percent_encoding
    )

    segments = F.split(F.regexp_replace(path, PATH_SESSION_ID_PATTERN, ""), "/")
    resolved = F.aggregate(
        segments, F.array().cast("array<string>"), _apply_path_segment
    )
    params = F.array_remove(
        F.split(F.regexp_replace(query, QUERY_SESSION_ID_PATTERN, ""), "&"), ""
    )
    sorted_params = F.sort_array(
        F.transform(params, lambda param: F.split(param, "=", 2))
    )
    sorted_query = F.array_join(
        F.transform(sorted_params, lambda pair: F.array_join(pair, "=")), "&"
    )
    return F.concat(
        F.lit("/"),
        F.concat_ws("?", F.array_join(resolved, "/"), empty_to_null(sorted_query)),
    )


def _apply_path_segment(path: Column, segment: Column) -> Column:
    return (
        F.when(
            segment == "..", F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(0)))
        )
        .when(segment.isin("", "."), path)
        .otherwise(F.array_append(path, segment))
    )


def _normalize_percent_encoding(text: Column) -> Column:
    """Lowercase the text, escaping only spaces, control characters, non-ASCII, ``#`` and ``%``."""
    # Decoding an escape can reveal another, but each pass removes at least two characters.
    passes = F.array_repeat(F.lit(0), F.floor(F.length(text) / 2).cast("int"))
    decoded = F.aggregate(
        passes,
        text,
        lambda acc, _: F.when(
            acc.rlike("%" + _PRINTABLE_ASCII_HEX), _unescape(acc)
        ).otherwise(acc),
    )
    reserved_escaped = F.replace(
        F.regexp_replace(decoded, r"%(?![0-9A-Fa-f]{2})", "%25"),
        F.lit("#"),
        F.lit("%23"),
    )
    encoded = _unescape(
        F.replace(F.url_encode(reserved_escaped), F.lit("+"), F.lit("%20"))
    )
    return F.lower(F.when(text.rlike(r"%|[^!-~]"), encoded).otherwise(text))


def _unescape(text: Column) -> Column:
    """Decode one level of percent-encoding, for printable ASCII characters only."""
    protected = F.regexp_replace(text, f"%(?!{_PRINTABLE_ASCII_HEX})", "%25")
    return F.url_decode(F.replace(protected, F.lit("+"), F.lit("%2B")))
