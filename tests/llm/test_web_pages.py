"""URL rules against trying every rule on every URL, and WARC records against reading them back."""

import base64
import hashlib
import itertools

import pytest

from epitally.llm import url_filter, warc

# Made up for the tests: every host of up to three labels under two endings, with short paths.
_LABELS = ("a", "B", "ab")
_HOSTS = [".".join(parts) for n in (1, 2, 3) for parts in itertools.product(_LABELS, repeat=n)]
_URLS = [f"{start}{host}{end}" for host in _HOSTS for start in ("http://", "x://")
         for end in ("", "/", "/x", "/x/", "/X/y", "/x/y?b/", "#/x/", "?/x/")]
_URLS += [None, "", "a/x/", "://", "http:///x/", "http://.a/", "http://a./x/", "http://a//x/", "é://é/x/"]
_RULES = {"a/": "block", "b/": "allow", "ab/": "allow", "a.b/x/": "block", "b.a/x": "allow", "ab.a/": "block",
          "b.ab/x/y": "block", "a/x/": "allow", "é/": "block"}


def _judged(url: str | None) -> tuple[str, str, str | None, str]:
    """Host, path, longest fitting rule and verdict, by trying every rule."""
    rest = (url or "").partition("://")[2].partition("?")[0].partition("#")[0]
    host, slash, path = rest.partition("/")
    host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    fitting = [rule for rule in _RULES if path.startswith(rule[rule.index("/"):])
               and ("." + host).endswith("." + rule[:rule.index("/")])]
    rule = max(fitting, key=len, default=None)
    return host, path, rule, _RULES.get(rule, "allow")


def test_urls_get_the_longest_of_all_rules(spark):
    pages = spark.createDataFrame(list(enumerate(_URLS)), "page_id long, url string")
    rows = url_filter.judge_urls(pages, _RULES.items()).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == dict(enumerate(map(_judged, _URLS)))
    assert len({r.rule for r in rows}) == len(_RULES) + 1


def test_rules_with_equal_hashes_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda text: 7)
    files = url_filter.write_rules(spark, _RULES.items())
    found = url_filter.find_rules([*sorted(_RULES), "c/", "abc/x/"], files)
    assert len(set(found[:-2])) == len(_RULES) and (found[:-2] >= 0).all() and list(found[-2:]) == [-1, -1]


def test_empty_tables_give_no_rows(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert url_filter.judge_urls(pages, _RULES.items()).isEmpty()
    responses = spark.createDataFrame([], "page_id long, record_id string, target_uri string, warc_date string, message binary")
    assert warc.derive_records(responses, "page_id").isEmpty()


def _sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


# Made up for the tests: each body with its content type, visible text, title and links.
_PAGES = [
    (b"<title>A\n b</title><h1>One</h1>two<br>three <b>four</b>", "text/html", "One\ntwo\nthree four", "A b", []),
    ("<p>caf\u00e9</p>".encode("latin-1"), "text/html; charset=ISO-8859-1", "caf\u00e9", "", []),
    (b"<a href=/x>1 &lt; 2</a><a href>3</a><a name=y>4<style>p{}</style>", "text/html", "1 < 234", "", ["/x"]),
    (b"<div><p>never closed <!-- gone --> <i>here", "no/such; charset=none", "never closed here", "", []),
    (b"", "text/html", "", "", []),
]


@pytest.mark.parametrize("copies", [1, 2])
def test_records_read_back_to_their_response(spark, copies):
    rows = [(i, f"<urn:uuid:{i}>", f"http://a/{i}", "2024-01-01T00:00:00Z",
             bytearray(b"HTTP/1.1 200 OK\r\nX-Twice: 1\r\nX-Twice: 2\r\nContent-Type: " + kind.encode() + b"\r\n\r\n" + body))
            for i, (body, kind, *_) in enumerate(_PAGES)] * copies
    responses = spark.createDataFrame(rows, "page_id long, record_id string, target_uri string, warc_date string, message binary")
    records = warc.derive_records(responses, "page_id").collect()
    assert len(records) == 2 * len(rows) and len({r.record_id for r in records}) == 2 * len(_PAGES)
    for r in records:
        body, kind, text, title, links = _PAGES[r.page_id]
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        content = rest[:int(fields["Content-Length"])]
        assert version == "WARC/1.0" and rest[len(content):] == b"\r\n\r\n"
        assert fields["WARC-Refers-To"] == f"<urn:uuid:{r.page_id}>" and fields["WARC-Block-Digest"] == _sha1(content)
        assert fields["WARC-Type"] == r.warc_type and fields["WARC-Record-ID"] == r.record_id
        if r.warc_type == "conversion":
            assert content.decode() == text
            continue
        about = [tuple(line.split(": ", 1)) for line in content.decode().split("\r\n")[:-1]]
        assert about == [("source-payload-digest", _sha1(body)), ("http-status", "HTTP/1.1 200 OK"),
                         ("http-header-x-twice", "1"), ("http-header-x-twice", "2"), ("http-header-content-type", kind),
                         ("title", title), *(("outlink", link) for link in links)]
