"""Tests for host and URL keys in plain and canonical (archive-style) form."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import run_sql, read_parquet_column
from webgloss.builders.url_lists import with_canonical_keys
from webgloss.functions import keys
from webgloss.reports.key_checks import MATCH_OUTCOMES

URL_KEYS = {
    "WWW.Blog.Kalo.test.": "test,kalo,blog)/",
    "www.test": "test,www)/",
    "www.www.kalo.test": "test,kalo,www)/",
    "www.kalo.test/README#a": "test,kalo)/README",
    "https://guest:x@y@kalo.test:443/a/?b=2&a=1": "test,kalo)/a/?b=2&a=1",
    "http://kalo.test:8080?q": "test,kalo:8080)/?q",
    "http://kalo.test:080": "test,kalo:080)/",
    "ftp://10.0.0.7/x": "7,0,0,10)/x",
    "https://Dev_old.CAFÉ.test/%C3%A9": "test,café,dev_old)/%C3%A9",
    "kalo.test/go?to=https://other.test/": "test,other)/",
    "http://kalo..test/": None,
    "http://kalo .test/": None,
    "http://kalo.test:/": None,
    "http:///kalo.test": None,
    "kalo.test\n": None,
    "": None,
    None: None,
}

# The session IDs are dummy test values.
CANONICAL_KEYS = {
    " HTTP://www2.Kalo.test:80/A/B/ ": "test,kalo)/a/b",
    "https://kalo.test:80/": "test,kalo:80)/",
    "https://guest@kalo..test.:443": "test,kalo)/",
    "//kalo.test/a\n/b#top": "test,kalo)/a/b",
    "kalo.test/a/./b/../../../c//d/": "test,kalo)/c/d",
    "http://Bücher.test/é b": "test,xn--bcher-kva)/%c3%a9%20b",
    "http://b%C3%BCcher.test/%C3%A9%20b": "test,xn--bcher-kva)/%c3%a9%20b",
    "http://kalo.test/%41%2541%25%34%31+": "test,kalo)/aaa+",
    "http://kalo.test/100%/%23/%ff/%2e%2e/x": "test,kalo)/100%25/%23/x",
    "http://kalo.test/?b=2&a-=0&a=3&a=1&": "test,kalo)/?a=1&a=3&a-=0&b=2",
    f"http://kalo.test/p;jsessionid={'0a' * 16}?PHPSESSID={'1b' * 16}&x=1": "test,kalo)/p?x=1",
    f"http://kalo.test/(S({'c' * 24}))/p.aspx?CFID=1&CFTOKEN=2": "test,kalo)/p.aspx",
    "http://kalo.test/?sid=7": "test,kalo)/?sid=7",
    "http://kalo.test/?cfid=7": "test,kalo)/?cfid=7",
    "http://kalo.test/?cftoken=7&a=1": "test,kalo)/?a=1&cftoken=7",
    "kalo.test/go?u=http://other.test/x": "test,kalo)/go?u=http://other.test/x",
    "http://kalo.test:/a": "test,kalo)/a",
    "http://😀.kalo.test/": "test,kalo,xn--e28h)/",
    "http://ｋalo.test/": "test,kalo)/",
    "http://[2001:DB8::1]/a": "2001:db8::1)/a",
    "http://[2001:db8::1]:8080/a": "2001:db8::1:8080)/a",
    "http://167772167/": "7,0,0,10)/",
    "http://012.00.03.0121/": "81,3,0,10)/",
    "http://0xA.0x0.1.0x11/": "17,1,0,10)/",
    "http://10.258/": "2,1,0,10)/",
    "http://10.0.0.300/": "300,0,0,10)/",
    "http://24.kalo.test/": "test,kalo,24)/",
    "http://www.test": "test,www)/",
    "http://kalo .test/": None,
    "http://%zz.test/": None,
    f"http://{'é' * 70}.test/": None,
    "": None,
    None: None,
}


def random_urls(count):
    tokens = [
        "www.",
        "WWW",
        ".",
        "a",
        "Kä",
        "test",
        ":",
        "80",
        "443",
        "@",
        "/",
        "://",
        "?",
        "#",
    ]
    tokens += ["-", "_", " ", "%", "%25", "2e", "%41", "..", "&", "=", "😀"]
    rng = random.Random(1)
    return sorted(
        {"".join(rng.choices(tokens, k=rng.randint(1, 9))) for _ in range(count)}
    )


def reference_url_key(url):
    rest = url.split("://", 1)[-1].split("#")[0]
    authority = re.split("[/?]", rest)[0]
    host = authority.lower().rsplit("@", 1)[-1]
    head, colon, port = host.rpartition(":")
    host, port = (head, port) if colon and port.isdigit() else (host, "")
    labels = host.strip(".").split(".")
    if labels[0] == "www" and len(labels) > 2:
        del labels[0]
    if not all(labels) or any(
        c.isascii() and not c.isalnum() and c not in "-_." for c in host
    ):
        return None
    port_suffix = "" if port in ("", "80", "443") else f":{port}"
    return (
        ",".join(reversed(labels))
        + port_suffix
        + ")/"
        + rest[len(authority) :].removeprefix("/")
    )


@pytest.fixture
def url_keys(frame):
    def compute_keys(urls):
        df = frame([(url,) for url in urls], "url string")
        return dict(df.select("url", keys.url_key("url")).collect())

    return compute_keys


@pytest.fixture
def canonical_keys(frame):
    def compute_keys(urls):
        df = with_canonical_keys(frame([(url,) for url in urls], "url string"))
        return dict(df.select("url", "canonical_url_key").collect())

    return compute_keys


def test_url_keys(url_keys):
    assert url_keys(URL_KEYS) == URL_KEYS


def test_url_keys_match_reference_implementation(url_keys):
    urls = random_urls(8000)
    assert url_keys(urls) == {url: reference_url_key(url) for url in urls}


def test_extracts_host_key_and_tld(frame):
    df = frame([("test,kalo,blog)/a)b,c",)], "key string")
    host_key = keys.host_key_from_url_key(F.col("key"))
    assert tuple(df.select(host_key, keys.tld_from_host_key(host_key)).first()) == (
        "test,kalo,blog",
        "test",
    )


def test_canonical_keys(canonical_keys):
    assert canonical_keys(CANONICAL_KEYS) == CANONICAL_KEYS


def test_canonicalisation_is_idempotent(canonical_keys):
    keys_by_url = canonical_keys(
        f"http://kalo.test/{path}" for path in random_urls(3000)
    )
    expected = {
        "http://kalo.test" + key.removeprefix("test,kalo)"): key
        for key in keys_by_url.values()
    }
    assert canonical_keys(expected) == expected


def test_canonicalisation_keeps_all_urls_and_repairs_some(runs):
    rows = runs["canonicalise_untidy_urls"].rows
    assert len({row.url for row in rows}) == len(rows)
    assert all(row.canonical_url_key.isascii() for row in rows if row.url_surtkey)
    assert any(row.canonical_url_key and not row.url_surtkey for row in rows)
    assert all(
        row.differs == (row.canonical_url_key != row.url_surtkey) for row in rows
    )


def test_fetched_urls_are_checked_against_index_under_both_key_rules(
    runs, untidy, canonical_keys
):
    sql = """SELECT crawl, url, url_surtkey FROM fetched_urls
        JOIN (SELECT DISTINCT * FROM url_index) USING (warc_filename, warc_record_offset)"""
    fetches = run_sql(untidy, sql)[1]
    get_archive_key = canonical_keys({url for _, url, _ in fetches}).get

    def classify_match(key, index_key):
        if key in (None, index_key):
            return "matched" if key else "unkeyed"
        if key.split(")")[0] != index_key.split(")")[0]:
            return "host_differs"
        return (
            "path_differs"
            if key.split("?")[0] != index_key.split("?")[0]
            else "query_differs"
        )

    expected = Counter()
    for crawl, url, index_key in fetches:
        expected[
            crawl, "plain", classify_match(reference_url_key(url or ""), index_key)
        ] += 1
        expected[crawl, "archive", classify_match(get_archive_key(url), index_key)] += 1
    run = runs["verify_url_keys"]
    actual = {
        (row.crawl, row.key_rule, outcome): row[outcome]
        for row in run.rows
        for outcome in MATCH_OUTCOMES
    }
    assert Counter(actual) == expected
    assert all(
        row.fetches == sum(row[outcome] for outcome in MATCH_OUTCOMES)
        for row in run.rows
    )
    unmatched_count = sum(row.fetches - row.matched for row in run.rows)
    assert (
        len(read_parquet_column(run.output / "unmatched_urls.parquet", "url_key"))
        == unmatched_count
        > 0
    )
