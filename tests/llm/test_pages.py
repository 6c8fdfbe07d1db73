"""Page operators: main text of odd markup, and archives that are read back, whole or damaged. All pages are made up."""

import hashlib
import io

from skiff.llm.site_templates import Page, extract_main_text
from skiff.llm.warc import Archive, encode_record, read_archives, write_archives


def test_main_text_of_odd_markup():
    source = (
        '<header>Top</header><div class="cookie-notice">We use</div><main><h1>T &amp; x</h1><p>One<b>bold</b>\n a<br>b<p>Two<ul><li>i<li>j</ul>'
        '<form>f</form><div id="comments"><p>c</div><script>"</p>"</script></main><aside>s</aside><footer>f'
    )
    assert Page(source).main_text(set()) == "T & x\nOnebold a b\nTwo\ni\nj"
    for odd, text in (("", ""), ("plain < text", "plain < text"), ("<p>a</b></div>b", "ab"), ("<!-- open", ""), ("<p title='>'>x", "x")):
        assert Page(odd).main_text(set()) == text


def test_names_and_quotes_take_no_article_text():
    cases = {
        "<main><p title=don't>It is here</p><p>Bob's</p></main>": "It is here\nBob's",
        '<main><div class="related-work">a</div><section class="social-science">b</section><div id=comment-syntax>c</div></main>': "a\nb\nc",
        '<main><p>One <button>Subscribe</button>two<span class="share">Tweet this</span> <svg><text>logo</text></svg><svg/>3</p></main>': "One two 3",
        '<div class="site-footer">f</div><div class="main ad-slot">g</div><p data-x="class=ad">h</p><a href=/x/>i</a': "h\ni",
        '<p title="a > b" hidden>x</p><p>y <a <b': "y",
    }
    for source, text in cases.items():
        assert Page(source).main_text(set()) == text


def test_open_names_within_an_article_go_where_they_recur(spark):
    page = '<main><p>Text {}</p><div class="related-work">{}</div></main>'
    rows = [(k, f"http://{'ab'[k % 2]}.org/{k}", page.format(k, "See also" if k % 2 else f"Work {k}")) for k in range(12)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: f"Text {k}" if k % 2 else f"Text {k}\nWork {k}" for k in range(12)}


def test_recurring_subtrees_of_a_host_go(spark):
    rows = [(k, f"http://{'ab'[k % 2]}.org/{k}", f"<div>Visit our shop</div><div><p>Text {k}</p></div>") for k in range(12)]
    rows += [(20, "http://c.org", "<div>Visit our shop</div>"), (21, None, None), (22, "x", "")]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: f"Text {k}" for k in range(12)} | {20: "Visit our shop", 21: "", 22: ""}


def test_copies_of_an_unmarked_page_keep_their_text(spark):
    page = "<div>Visit our shop</div><div><p>Text {}</p></div>"
    rows = [(k, f"http://a.org/{k}", page.format(max(k, 5))) for k in range(12)]  # six copies, then six other pages
    rows += [(20 + k, f"http://b.org/{k}", "<div><p>Only this</p></div>") for k in range(6)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: f"Text {max(k, 5)}" for k in range(12)} | {20 + k: "Only this" for k in range(6)}


def test_archives_round_trip(spark, scratch):
    long = "é" * 900
    rows = [(1, "u", long), (5, None, long), (3, "u\r\nx", "short"), (4, "u", "short"), (6, "u", None), (7, "u", "")]
    files = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/warc")
    got = {r.record_id: r for r in read_archives(files).collect()}
    assert len(got) == 6 and not any(r.gap for r in got.values())
    for page, _, html in rows:
        r = got[f"urn:page:{page}"]
        assert r.payload_digest == hashlib.sha1((html or "").encode()).hexdigest() and r.payload_bytes == len((html or "").encode())
        assert (r.record_type, r.refers_to) == (("revisit", "urn:page:5") if page == 1 else ("response", None))
        assert page == 1 or r.payload == (html or "").encode()


def _read(data):
    return [(a, b, x if isinstance(x, str) else x["payload"]) for a, b, x in Archive(io.BytesIO(data), len(data))]


def test_damage_costs_only_the_damaged_record():
    for level in (None, 3):
        parts = [encode_record("resource", {"WARC-Record-ID": f"<{k}>"}, bytes([65 + k]) * 3000 + bytes(range(256)), level) for k in range(4)]
        assert [x[2][:1] for x in _read(b"".join(parts))] == [b"A", b"B", b"C", b"D"]
        broken = bytearray(parts[1])
        broken[4:12] = b"\x00" * 8
        torn = parts[2][: len(parts[2]) // 2]
        got = _read(parts[0] + bytes(broken) + torn + parts[3])
        start, end = len(parts[0]), len(parts[0]) + len(broken) + len(torn)
        assert [x[2][:1] for x in got if isinstance(x[2], bytes)] == [b"A", b"D"]
        assert [(a, b) for a, b, x in got if isinstance(x, str)] == [(start, end)]
    assert _read(b"") == [] and [x[:2] for x in _read(b"no archive")] == [(0, 10)]
