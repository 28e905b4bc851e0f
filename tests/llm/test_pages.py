"""Page and scan operators against plain versions of their rules. All pages, keys and texts are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
import time

import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from aqualake.llm import html, secrets, token_counts, urls, warc

PAGES = "page_id long, url string, html string, text string, file string, digest string"


def page_frame(spark, rows):
    """Pages with extra columns whose names clash with names used inside the operators."""
    return spark.createDataFrame([(i, u, h, "t", "f", "d") for i, u, h in rows], PAGES)


def odd_pages():
    long = "<p>é " + "word " * 30_000
    same = "<p>" + "same page " * 20
    return [(1, "http://a/ b\r\nc", same), (2, None, same), (3, "u", same), (3, "u", same), (4, "u", None), (5, "u", ""),
            (6, "u", "short"), (7, "u", "short"), (8, "u", long), (9, "u", "WARC/1.1\r\n\r\n" * 20), (None, "u", same)]


def test_archives_give_every_page_back(spark):
    rows = odd_pages()
    index = warc.archive_pages(page_frame(spark, rows))
    found = warc.read_records(index).collect()
    assert sorted((r.page_id or 0) for r in found) == sorted((i or 0) for i, _, _ in rows)
    for page_id, _, page in rows:
        data = (page or "").encode()
        for row in (r for r in found if r.page_id == page_id):
            assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
            revisit = data.startswith(b"<p>same") and page_id != 1
            assert (row.record_type, row.refers_to) == (("revisit", 1) if revisit else ("response", None))
            assert row.payload == (None if revisit else data)
    assert warc.read_records(warc.archive_pages(page_frame(spark, []))).isEmpty()


def test_each_record_is_a_member_at_its_offset(spark):
    index = warc.archive_pages(page_frame(spark, odd_pages())).collect()
    for file in {row.file for row in index}:
        system, path = fs.FileSystem.from_uri(file)
        whole = system.open_input_stream(path, compression=None).read()
        own = sorted((r for r in index if r.file == file), key=lambda r: r.offset)
        parts = [gzip.decompress(whole[r.offset:r.offset + r.length]) for r in own]
        assert all(part.startswith(b"WARC/1.1\r\nWARC-Type: ") and r.record_id.encode() in part
                   for part, r in zip(parts, own))
        assert b"".join(parts) == gzip.decompress(whole)


def test_site_rules_match_a_plain_search(spark):
    rules = [urls.SiteRule(*rule) for rule in (("allow", "org/"), ("block", "example.org/es/"),
                                               ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))]
    rng = random.Random(1)
    hosts = ["example.org", "www.Example.org", "badexample.org", "x.com", "com", "org.net", "org", "casino-win.com", "a.b"]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/123", "/en/2", "/fr/x", "/de/", "/DE/", "?x=/de/", "#/fr/", "/de/?q"]
    rows = [(i, f"{rng.choice(['http', 'https', ''])}://{rng.choice(hosts)}{rng.choice(paths)}", None)
            for i in range(400)]
    rows += [(500, None, None), (501, "", None), (502, "example.org/es/", None), (503, "a://org/://com/de/", None)]
    for row in urls.judge_urls(page_frame(spark, rows), rules).collect():
        url = next(u for i, u, _ in rows if i == row.page_id) or ""
        rest = url.split("://", 1)[1] if "://" in url else ""
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = host.lower()
        fits = [r for r in rules for h, p in [r.site.split("/", 1)]
                if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
        best = max(fits, key=lambda r: len(r.site), default=None)
        assert (row.host, row.path, row.rule) == (host, path, best and best.site), url
        assert row.verdict == (best.verdict if best else "block" if "casino" in host else "allow")
    assert urls.judge_urls(page_frame(spark, []), rules).isEmpty()


def test_rules_are_indexed_by_their_rarest_token():
    index = urls.RuleIndex([urls.SiteRule("block", "example.org/es/")], {"example": 9, "org": 3, "es": 5})
    assert list(index.by_token) == ["org"]


ARTICLE = ("The river was high and the boats that had come from the coast lay in the harbour for most of the week, "
           "with their crews on shore and nothing to do but wait for the wind.")


def test_main_text_of_plain_and_structured_pages(spark):
    menu = "<nav><ul><li><a href='/'>Home</a></li></ul></nav>"
    page = (f"<html><head><title>T</title><script>var a='</p><p>x'</script></head><body>{menu}"
            f"<div class='cookie-notice'>We use cookies on this site and that is all there is to it for you.</div>"
            f"<article><h1>Head &amp;\n line</h1><p>{ARTICLE}<br>{ARTICLE}<p>Yes.</p><aside>See also</aside>"
            f"<form><label>Name</label></form></article>"
            f"<div id='comments'><p>{ARTICLE} I agree.</p></div><footer>&copy; nobody</footer></body></html>")
    plain = (f"<body><div><a href=1>One</a> <a href=2>Two</a> <a href=3>Three</a></div><h2>Title</h2><p>{ARTICLE}</p>"
             f"<p>Short end.</p><div>{ARTICLE}</div><div><a href=4>More of this and that</a></div>"
             f"<div>Copyright &copy; 2020 nobody</div>")
    rows = [(1, "u", page), (2, "u", plain), (3, None, None), (4, "u", ""), (5, "u", "<p>&lt;b&gt; a\u00a0 b"), (6, "u", "<"),
            (7, "u", "<article>" + "<div>" * 3000 + ARTICLE)]
    found = {r.page_id: r.text for r in html.extract_text(page_frame(spark, rows)).collect()}
    assert found[1] == f"Head & line\n{ARTICLE} {ARTICLE}\nYes."
    assert found[2] == f"Title\n{ARTICLE}\nShort end.\n{ARTICLE}"
    assert (found[3], found[4], found[5], found[7]) == ("", "", "<b> a b", ARTICLE)


def test_names_of_wrappers_and_sections_lose_no_text():
    comments = f"<div id='comments'><article class='comment-body'><p>{ARTICLE} I agree.</p></article></div>"
    inside = (f"<article><h1>Head</h1><p>{ARTICLE}</p><section id='related-work'><h2 id='share-prices'>Prices</h2>"
              f"<p>{ARTICLE}</p></section></article>")
    text = f"Head\n{ARTICLE}\nPrices\n{ARTICLE}"
    notice = "<div class='cookie-notice'>We use cookies on this site and that is all there is to it for you.</div>"
    for wrapper in ("div id='page' class='has-sidebar'", "div class='comments-open nav-left'", "form id='search'", "main"):
        end = f"</{wrapper.split()[0]}>"
        assert html.main_text(f"<body class='no-comments'>{notice}<{wrapper}>{inside}{comments}{end}") == text
        plain = f"<{wrapper}><h2>Title</h2><p>{ARTICLE}</p><p>{ARTICLE}</p>{end}"
        assert html.main_text(f"{notice}{plain}") == f"Title\n{ARTICLE}\n{ARTICLE}"


def test_article_elements_are_a_hint_and_stop_words_decide():
    card = "<article><h3><a href='/x'>Another story of the week</a></h3><p>Read it now.</p></article>"
    page = f"<div><h1>Title</h1><p>{ARTICLE}</p><p>Yes.</p><p>{ARTICLE}</p></div><div>{card * 3}</div>"
    assert html.main_text(page) == f"Title\n{ARTICLE}\nYes.\n{ARTICLE}"
    listing = "Lamps | Chairs | Tables | Carpets | Curtains | Mirrors | Shelves | Cushions | Blankets | Candles | "
    listing = (listing * 3).strip()
    code = "total = sum(values)\nprint(total)\nfor value in values:\n    print(value / total, value, total)"
    body = f"<p>{ARTICLE}</p><p>{listing}</p><pre>{code}</pre><p>{ARTICLE}</p>"
    assert html.main_text(f"<div>{body}</div>") == f"{ARTICLE}\n{' '.join(code.split())}\n{ARTICLE}"
    # What stands in an article belongs to it, so there the listing stays.
    assert html.main_text(f"<article>{body}</article>") == f"{ARTICLE}\n{listing}\n{' '.join(code.split())}\n{ARTICLE}"
    unlisted = "Nehir yükselmişti ve kıyıdan gelen tekneler haftanın çoğunda limanda rüzgarın dinmesini bekledi."
    for tag in ("div", "article"):
        assert html.main_text(f"<p><a href='/'>Ana sayfa</a></p><{tag}><p>{unlisted}</p></{tag}>") == unlisted
    assert html.main_text("<p><a href='/'>Home</a></p><article><p>Closed today.</p></article>") == "Closed today."


PROSE = "The harbour was full of boats and the wind was on its way to the north when we had seen it."


@pytest.mark.parametrize("page", [
    "<html><head><title>Boats</title><meta charset=utf-8><body><p>{0}<p>{0}",
    "<title>Boats</title><style>p {{}}</style><p>{0}</p><p>{0}</p>",
    "<head><link rel=x><title>Boats</title><article><p>{0}</p><p>{0}</p></article>",
    '<a name="top"><article><p>{0}</p><p>{0}</p></article>',
    '<a id="top"><nav><a href="/1">Home</a> <a href="/2">All the news that was in it</a></nav><main><p>{0}</p><p>{0}</p></main>',
    '<main><b><p>{0}</b></p><p>{0}</i></span></p></main></div></div><footer>The end of it was near and we had to go.</footer>',
])
def test_tags_left_out_or_open_lose_no_text(page):
    assert html.main_text(page.format(PROSE)) == f"{PROSE}\n{PROSE}"


def test_an_article_keeps_its_lists_of_names():
    works = "Okafor, Lindqvist, Brandt: Coastal sediment transport, Volume 12, Springfield Academic Press, 1998, pages 210-245. " * 3
    prose = " ".join([PROSE] * 9)
    page = f"<article><p>{prose}</p><p>{works}</p><p>{prose}</p></article><div>{works}</div>"
    assert html.main_text(page) == f"{prose}\n{works.strip()}\n{prose}"


def test_unmatched_end_tags_take_no_extra_time():
    began = time.monotonic()
    page = "<div><i>" * 20_000 + "</b></i>" * 100_000 + f"<p>{PROSE}</p>"
    assert html.main_text(page) == PROSE and time.monotonic() - began < 10


def test_fixed_rules_match_the_plain_patterns_and_keys_are_learned(spark):
    rng = random.Random(8)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    key = lambda n: "".join(rng.choice(letters) for _ in range(n))
    texts = [None, "", "token: secret=abcdef", 'é PassWord" : "abc" api-key=abcdefgh APIKEY=12345', "AKIA" + "A1" * 8,
             "AKIA" + "A1" * 7, "0123456789abcdef" * 2, "x" * 50_000 + " secret = " + key(20), "ſecret=abcdefgh"]
    texts += [f"the word {key(40)} and more" for _ in range(40)]
    texts += [f"order {rng.randrange(10**15, 10**16)} of the day" for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "s", "b") for i, t in enumerate(texts)],
                                 "doc_id long, text string, spans string, own string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.find_secrets(docs).collect()}
    assign = r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|""" \
             r"""[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for i, text in enumerate(texts):
        text = text or ""
        wanted = [("assign", *m.span()) for m in re.finditer(assign, text) if len(m[1]) >= 6]
        wanted += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        wanted += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [s for s in found[i] if s[0] != "learned"] == sorted(wanted, key=lambda s: (s[1], secrets.KINDS.index(s[0])))
    learned = [any(kind == "learned" for kind, _, _ in found[i]) for i in range(len(texts))]
    assert sum(learned[9:49]) >= 36 and sum(learned[49:]) <= 2


def test_network_learns_from_every_finding_of_the_corpus(spark, monkeypatch):
    """Passwords of one unusual form, made up for the test, are learned wherever they stand among thousands of others."""
    rng = random.Random(4)
    texts = [f"note {i} password={''.join(rng.choice('abcdefgh0123456789') for _ in range(24))}" for i in range(4500)]
    texts += [f"plain words about harbour number {i}" for i in range(4500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {row.label: row["count"] for row in secrets.corpus_findings(docs, "text").groupBy("label").count().collect()} \
        == {1: 4500, 0: 4500}
    monkeypatch.setattr(secrets, "FINDINGS_PER_TASK", 2000)
    monkeypatch.setattr(secrets, "ROUNDS", 1)
    monkeypatch.setattr(secrets, "EPOCHS", 1)
    first, again, less = (secrets.fit(some) for some in (docs, docs.orderBy(docs.doc_id.desc()), docs.where("doc_id % 4500 > 0")))
    assert (first.filters == again.filters).all() and first.thresholds == again.thresholds
    assert (first.filters != less.filters).any()


def test_network_tells_keys_from_other_long_strings():
    """Held-out strings of each kind, judged as a scan judges them, in words that the network never saw."""
    rng = random.Random(99)
    lower = "abcdefghijklmnopqrstuvwxyz"
    every = lower + lower.upper() + "0123456789"
    words = "harbour boats wind north winter village lantern bridge market window season journal article comment".split()

    def run(letters: str, size: int) -> str:
        return "".join(rng.choice(letters) for _ in range(size))

    network = secrets.train(secrets.generated_findings(8000))
    keys = [lambda: run(every, 32), lambda: run(every, 16), lambda: run(every[:52], 40), lambda: run(lower, 16),
            lambda: f"postgres://app:{rng.choice(words).capitalize()}{run(every, 4)}@db.host/main"]
    others = [lambda: "-".join(run("0123456789abcdef", size) for size in (8, 4, 4, 4, 12)),
              lambda: f"/articles/2023/04/{'-'.join(rng.sample(words, 4))}-7", lambda: f"the password {rng.choice(words)}"]

    def flagged(text: str) -> bool:
        free = secrets.untouched(secrets.candidates(text), [span for _, *span in secrets.base_spans(text)])
        return any(network.accepts(secrets.excerpt(text, *span)) for span in free)

    for kinds, low, high in ((keys, 0.9, 1), (others, 0, 0.05)):
        for kind in kinds:
            assert low <= sum(flagged(f"We looked at {kind()} and went on.") for _ in range(100)) / 100 <= high
    assert flagged("x" * 20 + " " + run(every, 1_000_000))


def test_token_counts_equal_the_library_and_fill_the_cache(spark, tmp_path):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [None, "", "  ", "It's 2024, we'll see!\n\n <|endoftext|>x<|endoftext|>", "a\x1cb\x1f c", "é e\u0301 ﬁ漢字 🙂",
             "same\t text", "same text", "A" * 3000, "w\u00a0w\u2003w\x85w", "word " * 30_000]
    docs = spark.createDataFrame([(i, t, "d", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, digest string, n_tokens int")
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        definition = token_counts.read_definition(spark, f"{folder}/{name}")
        library = Tokenizer.from_str(definition)
        cache = f"{tmp_path}/cache"
        for _ in range(2):
            for row in token_counts.count_tokens(docs, definition, cache).collect():
                text = texts[row.doc_id] or ""
                assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids), (name, text[:40])
                assert row.n_bytes == len(text.encode())
    stored = spark.read.parquet(cache).groupBy("version").count().collect()
    assert sorted(r["count"] for r in stored) == [9, 10]
    assert token_counts.count_tokens(docs.where("false"), definition).isEmpty()
