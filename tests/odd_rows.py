"""Rows at the edge of what the input tables allow. All are made up, and many damaged on purpose."""

from datetime import datetime

NAN = float("nan")
NOON = datetime(2021, 12, 7, 12, 0, 0)
OLD = "CRAWL-2021-49"
MID = "CRAWL-2023-23"
LATE = "CRAWL-2024-33"
FIRST_ID = 10**9


def _with_ids(rows):
    return [(FIRST_ID + i, *row) for i, row in enumerate(rows)]


def _make_list_file_rows(list_name, *lines):
    return [
        (list_name, f"{list_name}-odd", line_number, line)
        for line_number, line in enumerate(lines, start=1)
    ]


def _make_capture_row(
    surt_key,
    offset,
    length,
    domain="odd.test",
    languages="en",
    subset="warc",
    crawl=OLD,
):
    return (
        surt_key,
        domain,
        NOON,
        languages,
        "odd.warc.gz",
        offset,
        length,
        crawl,
        subset,
    )


def _make_page_row(url, score=3, dump=OLD, language_score=0.75):
    return score, {"url": url, "dump": dump, "language_score": language_score}


def _members(*members):
    members_json = ",".join(f'{{"ns":{ns},"title":"{title}"}}' for ns, title in members)
    return f'{{"query":{{"categorymembers":[{members_json}]}}}}'


EDGE_CASE_ROWS = {
    "url_index": [
        *[_make_capture_row("test,odd)/", 0, 100)] * 3,
        _make_capture_row("test,odd)/", 100, 2**25, languages=""),
        _make_capture_row("test,odd)/", 2**24, 5, languages=",en"),
        _make_capture_row("test,odd)/", 2**26, 0, languages=None),
        _make_capture_row('test,odd)/a,"b"\n)c', 2**27, 7, domain=None),
        _make_capture_row("no-bracket", 2**28, 7, subset="robotstxt"),
        _make_capture_row("test,odd)/", 2**29, 7, crawl="CRAWL-2030-01"),
    ],
    "host_index": [
        ("test,odd", "test", "odd.test", NAN, NAN, OLD),
        ("test,odd", "test", "odd.test", None, 9.5, MID),
        ("test,odd", "test", "odd.test", 1.0, 9.5, LATE),
        ("test,odd,a,b", "test", "odd.test", None, None, OLD),
        ("test,odd,no-tld", None, None, 2.0, 2.0, OLD),
        ("test,odd:8080", "test", "odd.test", 2.0, 2.0, OLD),
        ("test,oddly", "test", "much.too.long.test", 2.0, 2.0, OLD),
        ("", "", "", 0.0, 0.0, OLD),
    ],
    "link_degrees": [
        *[("test,odd", 1, 2, OLD)] * 2,
        ("test,odd", None, None, LATE),
        ("test,odd", 2**40, None, LATE),
        ("test,odd", -5, 2**40, MID),
        (None, None, None, OLD),
        ("", 0, 0, OLD),
    ],
    "topic_scores": [
        ("test,odd", NAN, 0.5, None, NAN, None, OLD),
        ("test,odd", 1e-300, 0.5, None, 0.5, True, OLD),
        (None, None, None, None, None, None, OLD),
    ],
    "capture_scores": [
        *[("test,odd)/", NOON, None, 0.9, 0.9, 0.9, OLD)] * 2,
        ("test,odd)/", NOON, 0.1, None, 0.5, 0.5, OLD),
        ('test,odd)/a,"b"\n)c', NOON, NAN, NAN, NAN, NAN, OLD),
        ("test,odd)/", None, 0.9, 0.9, 0.9, 0.9, OLD),
    ],
    "scored_pages": [
        (None, None),
        _make_page_row(None),
        _make_page_row("odd.test", score=5, dump="CRAWL-1999-01"),
        _make_page_row("https://odd.test", score=None, language_score=None),
        _make_page_row("https://odd.test/", score=1, dump="CRAWL-2029-01"),
        _make_page_row("http://User@WWW.Odd.Test.:443/#top", language_score=NAN),
        _make_page_row("://odd.test:8080", score=-3, dump=None, language_score=0.8125),
        _make_page_row("https://odd.test?no=slash"),
    ],
    "directory_lines": _with_ids(
        [
            ("odd-s.tsv", "+7\tWorld/\t"),
            ("odd-s.tsv", "7\t/Cooking//Odd/"),
            ("odd-s.tsv", "8\t\t1"),
            ("odd-s.tsv", "9\tHome\t2147483648"),
            ("odd-s.tsv", "\t"),
            ("odd-c.tsv", 'https://odd.test\t"unclosed\t\\\t007\textra'),
            ("odd-c.tsv", "HTTPS://odd.test\t\t\t7"),
            ("odd-c.tsv", "https://odd.test:8080/a#b\t\t\t7"),
            ("odd-c.tsv", "https://odd.test/\t\t\t 7"),
            ("odd-c.tsv", "https://odd.test/\t\t\t٧"),
            ("odd-c.tsv", "https://odd.test/\t\t\t9223372036854775808"),
            ("odd-c.tsv", "https://odd.test/\t\t\t8"),
            ("odd-c.tsv.bak", "https://odd.test/\t\t\t7"),
        ]
    ),
    "list_lines": _with_ids(
        [
            *_make_list_file_rows(
                "popularity",
                '+1,"odd.test"',
                "0,odd.test",
                ",odd.test",
                "2,",
                "1.5,a",
                " ",
            ),
            *_make_list_file_rows(
                "gov_registry", "head", 'odd.test,"","A ""B"", C", ,', "odd.test,,,,,"
            ),
            *_make_list_file_rows(
                "malware_urls",
                '"#1",,https://no.test',
                ",,HTTP://u@Odd.Test.:81/?a",
                "1",
            ),
            *_make_list_file_rows(
                "phishing_urls", "1,https://head.test", "2,odd.test", "3,http:///x"
            ),
            *_make_list_file_rows(
                "ddos_domains", "\xa0.WWW.Odd.Test.\t", " # no.test", "test", "a b.test"
            ),
            *_make_list_file_rows(
                "spam_patterns",
                r"\b",
                r"o?odd\.(test|)?",
                r"a??\.test",
                r"\.",
                " # note",
            ),
            *_make_list_file_rows(
                "shortener_patterns", r"(?:WWW\.)?odd\.test#x", r"(a|b)(c|d)\-é\.test"
            ),
            *_make_list_file_rows(
                "lookup_terms", "odd.test\xa0", "*.odd.test:8080", "odd.test?", "*", ","
            ),
            *_make_list_file_rows(
                "lookup_terms",
                " odd.test",
                "test,od",
                "Test",
                "/",
                "odd.test#a",
                "test/",
            ),
            *_make_list_file_rows(
                "index_manifest",
                "CRAWL-2024/crawl=file",
                "a/xcrawl=1/crawl=CRAWL-2025/b ",
            ),
        ]
    ),
    "source_documents": _with_ids(
        [
            (
                "tag_dump",
                "a",
                '{"": {"urls": ["x://WWW.www.odd.test/a\\t\\"b\\", ", null]}, "/": {}}',
            ),
            (
                "tag_dump",
                "b",
                '{"news": {"urls": ["https://odd.test", "https://www..odd.test"]}}',
            ),
            ("tag_dump", "c", '{"cut": {"urls": ["https://cut.test"]}'),
            ("tag_dump", "d", '{"tail": {"urls": ["https://tail.test"]}} and more'),
            (
                "registry",
                "e",
                '[null, {"domains": [".ODD.test.", null, "nodot"], "name": null}]',
            ),
            ("registry", "f", '{"name": "Not a list", "domains": ["object.test"]}'),
            (
                "ranking_list",
                "g",
                "<TD><A HREF='2025/odd.php'> Odd &amp; Co </A></TD><td><a ",
            ),
            (
                "ranking_profile",
                "2025/odd.php",
                "<tr><td>Domain</td><td>WWW.Odd.test</td></tr>",
            ),
            ("ranking_profile", "2025/odd.php", ""),
        ]
    ),
    "wiki_responses": _with_ids(
        [
            (
                "en",
                "members",
                "Category:Satirical websites",
                _members((0, "Odd"), (14, "Loop")),
            ),
            (
                "en",
                "members",
                "Loop",
                _members((14, "Loop"), (14, "Category:Websites by topic")),
            ),
            (None, "members", "Loop", _members((0, "No wiki"))),
            ("en", "members", "Loop", "[]"),
            (
                "en",
                "pageprops",
                None,
                '{"query":{"pages":{"1":{"title":"Odd",'
                '"pageprops":{"wikibase_item":"X"}},"2":{}}}}',
            ),
            (
                None,
                "entities",
                None,
                '{"entities":{"X":{"claims":{"P856":[{},'
                '{"mainsnak":{"datavalue":{"value":"u@WWW.odd.test:81/a"}}},'
                '{"mainsnak":{"datavalue":{"value":"www.test"}}}]}}}}',
            ),
        ]
    ),
    "wiki_pages": _with_ids(
        [
            (
                "en",
                "rsp",
                "Odd",
                '{|\n|- class="x s-d s-b" id="Odd_One"\n| x\n| WWW.Odd.test\n|}',
            ),
            (
                "en",
                "rsp_x",
                "Odd",
                "\n|-\n| ODD ONE\n|| {{rspstatus|GR}} odd.test\n|-\n| {{RSPSTATUS|x}}",
            ),
            (
                "en",
                None,
                "Odd",
                "*\n\n Odd\xa0one — not reliable www.com\n** x\n*Ab\r\n",
            ),
            (
                "en",
                "regional",
                "Odd",
                "{|\n|-\n|!! Odd || unusable odd.test\n|-\n! !a || b\n|}\n* Lost",
            ),
            (
                "qaa",
                None,
                "Odd",
                "== ==\nodd.test\n=== Odd a.test ===\n\nwww.www.ab.test ODD.test",
            ),
            (
                "qab",
                None,
                "Odd",
                "{{Source ODS|nom= |Utilisations domaine| WWW.odd.test// }}",
            ),
            (
                "qab",
                None,
                "Odd",
                "{{Source ODS|nom=Cut off Utilisations domaine|odd.test",
            ),
            ("qab", None, "Odd", None),
        ]
    ),
    "pages": _with_ids(
        [(None,), ("",), ("a@b@WWW.Odd.test.:080?q#f",), ("http://odd.test:/",)]
    ),
}
