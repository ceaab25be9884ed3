"""Operators on pages, URLs, embeddings and conversations, on small made-up rows."""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import functions as F

from salesstar.llm import chat, html_text, top_k, url_filter
from salesstar.llm.queries import URL_RULES, url_example


def test_main_text_leaves_out_page_furniture(spark):
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><li>Menu</li></nav>"
            "<div class='cookie-notice'>Accept?</div><div><p>We use one sentence on every page.</p></div>"
            "<div id=story><h1>Title {0}</h1><p>Some <b>bo</b>ld &amp; caf&eacute;<br>text {0}<p>More\n {0}</div>"
            "<form>Search</form><section class=comments><p>First!</p></section><footer>&copy; us</footer>")
    rows = [(i, "http://a.example/%d" % i, page.format(i), "own") for i in range(12)]
    rows += [(20, "http://b.example/", "<article><p>Alone</p><aside>no</aside></article><p>out</p>", "own"),
             (21, None, None, None), (22, "x", "", None), (23, "x", "no markup <", None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    texts = {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}
    for i in range(12):
        assert texts[i] == f"Title {i}\n\nSome bold & café text {i}\n\nMore {i}"
    assert texts[20] == "Alone" and texts[21] == texts[22] == "" and texts[23] == "no markup <"
    assert html_text.extract_text(pages.limit(0)).count() == 0


def extracted(spark, pages: list[str]) -> list[str]:
    """Main texts of the pages of one host."""
    rows = spark.createDataFrame([(i, "http://a.example/", page) for i, page in enumerate(pages)], "i int, url string, html string")
    return [row["text"] for row in html_text.extract_text(rows).orderBy("i").collect()]


def test_text_that_articles_share_stays(spark):
    page = "<body><div>Our motto</div>%s<p>Shared paragraph of some length</p><p>Own {0}</p>%s</body>"
    for tags in (("<article>", "</article>"), ("<div id=story>", "</div>")):
        pages = [(page % tags).format(i) for i in range(12)]
        assert extracted(spark, pages) == [f"Shared paragraph of some length\n\nOwn {i}" for i in range(12)]
        copies = extracted(spark, pages[:1] * 12)
        assert len(set(copies)) == 1 and "Own 0" in copies[0]


def test_template_decides_alike_on_small_and_large_hosts(spark):
    page = ("<div class=x1>Subscribers read more, every day</div><div class=x2><h2>Title {0}</h2><ul><li><a>Source</a> <a>{0}</a></ul>"
            "<p>Story number {0}, told at some length so that it is most of what this page says, and differs.</p></div>")
    for n in (4, 40):
        assert extracted(spark, [page.format(i) for i in range(n)]) == [
            f"Title {i}\n\nSource {i}\n\nStory number {i}, told at some length so that it is most of what this page says, and differs."
            for i in range(n)]


def test_slots_of_a_template():
    token = lambda place, parent, first, size, texts, n=1: dict(place=place, parent=parent, n=n, first=first, size=size, texts=texts)
    found = [token(0, None, 0, 0, 1), token(1, 0, 1, 0, 1), token(2, 1, 2, 5, 1), token(3, 1, 3, 95, 9)]
    assert html_text.slots(found) == (3, [2])
    assert html_text.slots([token(0, None, 0, 0, 1)]) == (None, []) == html_text.slots([])


def test_layout_names_do_not_hide_the_article():
    for page in ("<body class='has-sidebar'><article class='post share-enabled'><p>Story</p>%s</article></body>",
                 "<div class='with-sidebar'><main><p>Story</p></main>%s</div>", "<div class='with-sidebar'><p>Story</p>%s</div>"):
        assert html_text.main_text(page % "<div class=ad></div><nav>Menu</nav>") == "Story"
    assert html_text.main_text("<div><p>A story</p></div><div class=comments><p>First</p></div>") == "A story"


def test_careless_markup():
    for page in ("<html><head><title>T</title><body><p>Story</p></body>", "<form><header>H</header><div><p>Story</p></div></form>",
                 "<body><nav><a>Menu</a><main><p>Story</p></main></body>", "<p title='it's'>Story</p>", "<p title='a>b'>Story",
                 "<div class=xyz><a>One</a> <a>Two</a></div><div><p>Story</p></div>"):
        assert html_text.main_text(page) == "Story"
    for piece in ("<a b ", "<a b='<a b=\"", "<!-", "<", "</div><p", "<script"):
        started = time.monotonic()
        html_text.main_text(piece * (1_000_000 // len(piece)) + "'")
        assert time.monotonic() - started < 10


def test_longest_url_rule_wins(spark):
    urls = {"http://Sub.Example.ORG/es/1?x": ("sub.example.org", "/es/1", "example.org/es/"), "a://x.org": ("x.org", "", None),
            "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1"), "ftp://b.com/fr/": ("b.com", "/fr/", "com/fr/"),
            "http://notorg/": ("notorg", "/", None), "no scheme": ("", "", None), None: ("", "", None)}
    host, path = url_filter.host_and_path(F.col("url"))
    rule = url_filter.first_rule(URL_RULES, F.col("host"), F.col("path"), lambda r: r.place)
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", host.alias("host"), path.alias("path"))
    assert {r["url"]: (r["host"], r["path"], r["rule"]) for r in rows.withColumn("rule", rule).collect()} == urls


def test_url_examples_go_by_whole_host_words(spark):
    want = {("m.ads-track.example.com", None): False, ("free-bets.example.com", "allow"): False, ("alphabets.example.com", None): None,
            ("news.example.com", None): True, ("news.example.com", "block"): None}
    rows = spark.createDataFrame(list(want), "host string, ruled string")
    found = rows.withColumn("example", url_example(F.col("host"), F.col("ruled"))).collect()
    assert {(r["host"], r["ruled"]): r["example"] for r in found} == want


def test_url_models_generalise(spark):
    rows = [(f"site{i}.net/news/{i}", True) for i in range(200)] + [(f"win-bets{i}.net/x/{i}", False) for i in range(60)]
    rows += [("daily.net/news/7", None), ("winbets.net/x/7", None), ("", None), (None, None)]
    urls = spark.createDataFrame(rows, "place string, good boolean")
    scores = {r["place"]: r["url_score"] for r in url_filter.with_url_scores(urls, F.col("good"), F.col("place")).collect()}
    assert scores["daily.net/news/7"] > 0.5 > scores["winbets.net/x/7"]
    blank = url_filter.with_url_scores(urls.filter("good is null"), F.col("good"), F.col("place"))
    assert {r["url_score"] for r in blank.collect()} == {0.5}


def test_top_k_is_exact_with_ties(spark, monkeypatch):
    monkeypatch.setattr(top_k, "SHARD_ROWS", 150)
    monkeypatch.setattr(top_k, "QUERY_ROWS", 6)
    values = np.random.default_rng(7).integers(-3, 4, (500, 5))
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(500, None), (None, [1] * 5), (501, [9, 9])]
    found = top_k.top_inner_products(spark.createDataFrame(rows, "id bigint, vector array<bigint>"), "id % 50 = 0", 7)
    want = set()
    for q in range(0, 500, 50):
        scores = values @ values[q]
        best = [i for i in np.lexsort((np.arange(500), -scores)).tolist() if i != q][:7]
        want |= {(q, n + 1, i, int(scores[i])) for n, i in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == want


def test_conversations_read_back(spark):
    # Made-up turns, some with control strings.
    said = [(1, 1, "assistant", r"b <|end|> <\|turn|> 漢🎉 "), (1, 0, "user", r"\### </turn> <|text|>"), (1, 2, "assistant", "\n c<"),
            (2, 0, None, None), (2, 1, "assistant", ""), (None, 0, "assistant", "alone")]
    rows = spark.createDataFrame(said, "conv_id bigint, turn int, role string, text string")
    done = {r["conv_id"]: r for r in chat.format_conversations(rows, chat.read_tokenizer()).collect()}
    for conv_id, row in done.items():
        own = sorted((t, r or "", x or "") for c, t, r, x in said if c == conv_id)
        assert [(chat.unescape(a), chat.unescape(b)) for a, b in chat.RENDERED_TURN.findall(row["text"])] == [t[1:] for t in own]
        assert len(row["token_ids"]) == len(row["loss_mask"]) and row["part"] == 0
    digests = {r["conv_id"]: r for r in chat.conversation_digests(rows, chat.read_tokenizer()).collect()}
    assert digests[1]["loss_chars"] == len(said[0][3] + said[2][3]) and digests[2]["loss_chars"] == 0
    assert chat.conversation_digests(rows.limit(0), chat.read_tokenizer()).count() == 0


def test_long_conversations_in_parts():
    import pyarrow as pa
    batch = pa.RecordBatch.from_pydict({"conv_id": [1] * 6 + [2], "role": ["assistant"] * 7, "text": ["ab" * 300_000] * 6 + ["x"]})
    parts = [(c, part, len(turns)) for group in chat._parts([batch]) for c, part, turns in group]
    assert parts == [(1, 0, 2), (1, 1, 2), (1, 2, 2), (2, 0, 1)]
