"""Pages, archives, vectors and preference pairs."""

from __future__ import annotations

import gzip
import tracemalloc
import uuid

import numpy as np
import pytest

from cardsweep.llm import embeddings, main_text, preferences, warc
from cardsweep.llm.components import connected_components

#: A made-up page with everything that surrounds an article.
PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style></head><body><header>Site</header><nav><li>Home</li></nav>
<div class="cookie-notice">We use cookies</div><aside>More</aside><article><h1>Title &amp; more</h1><p>First
 <b>bold</b>text<br>line<p>Second<script>x("</p>")</script><form><input>Mail</form><div class="comments"><p>Nice!</p></div></article>
<footer>&copy; 2020</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text.main_text(PAGE) == "Title & more\n\nFirst boldtext line\n\nSecond"
    assert main_text.main_text(None) == main_text.main_text("") == ""
    assert main_text.main_text("<p>cut off <a href='x") == "cut off"


def test_template_slots_are_dropped(spark):
    """Unmarked boxes that a host repeats go, the varying text between them stays."""
    page = "<html><body><div>Same on all pages</div><section><p>Own words {0} here {0}</p></section></body></html>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(40)] + [(40, None, None), (41, "http://b.example/", page.format(1))]
    out = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out[7] == "Own words 7 here 7" and out[40] == "" and out[41].startswith("Same on all pages")


@pytest.mark.parametrize("element", ["article", "section"])
def test_loose_template_text_keeps_what_is_nested_beside_it(spark, element):
    page = f"<html><body>Skip to content<div>Back to top<{element}><p>Own words {{0}}</p></{element}></div></body></html>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(40)]
    out = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in out} == {i: f"Own words {i}" for i in range(40)}


def test_copies_of_pages_do_not_make_an_article_template(spark):
    page = "<html><body><div>Same on all pages</div><section><p>Own words {0}</p></section></body></html>"
    articles = [i % 3 for i in range(180)] + list(range(3, 23))
    rows = [(i, f"http://a.example/{i}", page.format(n)) for i, n in enumerate(articles)]
    out = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in out} == {i: f"Own words {n}" for i, n in enumerate(articles)}


def test_archive_round_trip(spark, out_dir):
    long, twin = "é\r\n\r\n" * 60_000, "same words " * 200
    rows = [(1, "http://x/ 1", long), (2, None, twin), (3, "u", twin), (4, "u", twin), (5, "u", None), (6, "u", "short"), (7, "u", "short"), (6, "u", "short")]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{out_dir}/w", file_records=3)
    got = sorted(((int(r.key), r.record_type, r.refers_to, r.complete, r.payload) for r in warc.read_archive(spark, f"{out_dir}/w").collect()),
                 key=lambda r: r[0])
    want = [(k, "revisit" if k in (2, 3) else "response", "4" if k in (2, 3) else None, True, None if k in (2, 3) else (h or "").encode())
            for k, _, h in sorted(rows, key=lambda r: r[0])]
    assert [(a, b, c, d, None if e is None else bytes(e)) for a, b, c, d, e in got] == want


@pytest.mark.parametrize("edges,want", [([], {}), ([(1, 2), (3, 2), (5, 4), (4, 4)], {1: 1, 2: 1, 3: 1, 4: 4, 5: 4}),
                                        ([(i, i + 1) for i in range(40)], dict.fromkeys(range(41), 0))])
def test_components(spark, edges, want):
    out = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in out} == want and len(out) == len(want)


def _texts(spark, pages: list[str]) -> list[str]:
    rows = [(i, f"http://a.example/{i}", page) for i, page in enumerate(pages)]
    out = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(out, key=lambda r: r.page_id)]


def _words(seed: int) -> str:
    return " ".join(f"w{n}" for n in np.random.default_rng(seed).integers(0, 5000, 30))


def test_boxes_in_articles_belong_to_the_template(spark):
    """Made-up pages: a box with a neutral name on 20 of 50 pages, a line on all, and a sentence that some authors use."""
    box, line, saying = "<div class='x7'><p>Join our club today</p></div>", "<p>Thank you for reading us</p>", "<p>All is well that ends well</p>"
    pages = [f"<article><h1>{_words(-i % 997)}</h1><p>{_words(i)}</p>{box if i % 5 < 2 else ''}{saying if i % 3 == 0 else ''}"
             f"{'<p>More words</p>' * (i % 4)}{line}</article>" for i in range(50)]
    for i, text in enumerate(_texts(spark, pages)):
        assert text.split("\n\n") == [_words(-i % 997), _words(i), *["All is well that ends well"] * (i % 3 == 0), *["More words"] * (i % 4)]


def test_copied_articles_are_no_template(spark):
    """Made-up pages: one article with an element of its own on 30 pages with different menus, beside 20 other articles."""
    copied = f"<article><h1>Title</h1><blockquote>{_words(1)}</blockquote><p>{_words(2)}</p></article>"
    pages = [f"<nav>{_words(100 + i)}</nav>{copied}" for i in range(30)] + [f"<article><h1>{_words(i)}</h1><p>{_words(50 + i)}</p></article>" for i in range(20)]
    assert _texts(spark, pages)[:30] == [f"Title\n\n{_words(1)}\n\n{_words(2)}"] * 30


def test_parts_of_a_line():
    assert main_text.main_text("<p>One <picture><source srcset=x><img src=y></picture>line <span class='advert'>Buy <span>now</span></span>here</p>") == "One line here"
    assert main_text.main_text("<p>One <span class='ad'>never closed</p><p>Two</p>") == "One\n\nTwo"


@pytest.mark.parametrize("element", ["<div>x", "<div class=c{0}>x", "<div>x</b1></section>"])
def test_deeply_nested_pages_take_little_memory(element):
    page = "<article>" + "".join(element.format(i) for i in range(1_000_000 // len(element)))
    tracemalloc.start()
    assert main_text.main_text(page).count("x") == page.count(">x")
    assert tracemalloc.get_traced_memory()[1] < 200e6
    tracemalloc.stop()


def test_no_pages_and_repeated_pages(spark):
    schema = "page_id long, url string, html string"
    assert main_text.extract_main_text(spark.createDataFrame([], schema)).isEmpty()
    out = main_text.extract_main_text(spark.createDataFrame([(1, None, "<p>a</p>")] * 2 + [(None, "http://a.example", None)], schema)).collect()
    assert sorted((r.page_id or 0, r.text, r.n_chars) for r in out) == [(0, "", 0), (1, "a", 1), (1, "a", 1)]


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((400, 16))
    base[100:180] = base[100] + 0.05 * rng.standard_normal((80, 16))
    base[200:203] = base[200]
    vectors = [v.astype(np.float32).tolist() for v in base] + [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    out = {r.vec_id: r for r in embeddings.near_duplicate_vectors(
        spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")).collect()}
    unit = np.array(vectors[:400], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    assert [out[i].n_links for i in range(400)] == ((unit @ unit.T >= 0.9).sum(1) - 1).tolist()
    assert out[150].component_id == 100 and not out[150].kept and out[100].kept
    assert all(out[i].n_links == 0 and out[i].kept for i in range(400, 405))


def test_dense_groups_that_are_linked_become_one(spark):
    """Each vector has more near copies than its list holds, and links with all of the other group behind them."""
    rng = np.random.default_rng(6)
    centres = np.zeros((2, 16))
    centres[:, 0], centres[1, 1] = 1, 0.4
    vectors = np.repeat(centres, 20, axis=0) + 0.002 * rng.standard_normal((40, 16))
    out = embeddings.near_duplicate_vectors(spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>")).collect()
    assert {(r.n_links, r.component_id) for r in out} == {(39, 0)}


def _linked(vectors: np.ndarray) -> np.ndarray:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)


def test_pairs_are_found_beside_a_large_group(spark, monkeypatch):
    """A single round sees few neighbours and misses pairs; the audit asks for more rounds."""
    for name, value in {"ORDERS": 1, "BLOCK": 16, "RECALL": 1.0}.items():
        monkeypatch.setattr(embeddings, name, value)
    rng = np.random.default_rng(7)
    pairs = np.repeat(rng.standard_normal((300, 32)), 2, axis=0) + 0.1 * rng.standard_normal((600, 32))
    vectors = np.concatenate([pairs, rng.standard_normal(32) + 0.01 * rng.standard_normal((300, 32))])
    out = {r.vec_id: r.n_links for r in embeddings.near_duplicate_vectors(spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>")).collect()}
    assert [out[i] for i in range(900)] == _linked(vectors).sum(1).tolist()


def test_links_come_from_the_neighbour_search(spark, monkeypatch):
    """Without sort orders nothing else compares the vectors, and the audit says so."""
    monkeypatch.setattr(embeddings, "MAX_ROUNDS", 1)
    monkeypatch.setattr(embeddings, "_first_lists", lambda balls, reach, seed: balls.sparkSession.createDataFrame([], embeddings._LINKS))
    vectors = np.repeat(np.random.default_rng(1).standard_normal((30, 16)), 2, axis=0)
    vectors[1::2, 0] += 1.2
    with pytest.warns(UserWarning, match="0% of the planted pairs"):
        out = embeddings.near_duplicate_vectors(spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>")).collect()
    assert sum(r.n_links for r in out) < _linked(vectors).sum()


def test_neighbours_of_neighbours_fill_full_lists(spark):
    """Vectors along an arc that each know only the next one, though all within the angle are linked."""
    turns = np.arange(40) * 0.05
    balls = spark.createDataFrame([(i, [float(np.cos(t)), float(np.sin(t))], 2, 0.0) for i, t in enumerate(turns)],
                                  "id long, vector array<float>, width int, radius double")
    known = spark.createDataFrame([(i, j, 0.05, 0.05) for i in range(40) for j in (i - 1, i + 1) if 0 <= j < 40], embeddings._LINKS)
    reach = float(np.arccos(0.9))
    for turn in range(4):
        known = spark.createDataFrame(embeddings._lists(known.union(embeddings._descend(known, balls, reach, turn)), reach).collect(), embeddings._LINKS)
    assert {(r.a, r.b) for r in known.collect() if r.gap <= reach} == {
        (i, j) for i in range(40) for j in range(40) if i != j and abs(i - j) * 0.05 <= reach}


def test_no_vectors_and_repeated_keys(spark):
    schema = "vec_id long, embedding array<float>"
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], schema)).isEmpty()
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 2.0]), (2, [0.0, 2.0]), (None, [1.0, 0.0])]
    out = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0) for r in out) == [(0, 0, 0), (1, 0, 1), (1, 2, 1), (2, 2, 1), (2, 2, 1)]


def test_preference_pairs(spark):
    """Made-up conversations: shared start, equal pair, nulls."""
    turns = [(1, s, t, r, x) for s, last in (("chosen", "good"), ("rejected", "bad"))
             for t, r, x in ((0, "user", "hi"), (1, "assistant", "yes?"), (2, "user", None), (3, "assistant", last))]
    turns += [(2, s, 0, "user", "same") for s in ("chosen", "rejected")] + [(None, "chosen", 0, None, "x")]
    out = preferences.format_preferences(spark.createDataFrame(turns, "pair_id long, side string, turn long, role string, text string")).collect()
    one = sorted((r.turn, r.part, r.rendered[r.trained_from:r.trained_to] if r.trained_to else None) for r in out if r.pair_id == 1)
    assert one == [(0, "prompt", None), (1, "prompt", None), (2, "prompt", None), (3, "chosen", "good"), (3, "rejected", "bad")]
    assert [r.part for r in out if r.pair_id == 2] == ["prompt"] and [r.part for r in out if r.pair_id is None] == ["chosen"]


def test_records_compressed_one_by_one(spark, out_dir):
    """WARC files usually hold one gzip member for each record."""
    page = {"key": "1", "url": "http://a.example/", "payload": b"<p>x</p>", "digest": "00" * 20}
    run = uuid.uuid4()
    records = [record for number in range(3) for record in warc.page_records(
        number, page["key"], page["url"], page["payload"], page["digest"], None, 1 << 16, run, "2024-01-01T00:00:00Z")]
    members = b"".join(gzip.compress(record + warc.END) for record in records)
    assert len(list(warc.parse_records(members))) == 3
    assert list(warc.parse_records(members)) == list(warc.parse_records(gzip.compress(b"".join(r + warc.END for r in records))))


def test_revisits_lead_to_the_stored_page(spark, out_dir):
    """Made-up pages: a revisit names record, date and address of its response; two stored rows with one key have no single record."""
    twin, other = "same words " * 200, "more words " * 200
    rows = [(1, "http://a/1", twin), (2, "http://a/2", twin), (3, "u", other), (4, "http://a/4", other), (4, "http://a/4", other)]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{out_dir}/w")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(f"{out_dir}/w").collect()
    records = [fields for file in files for fields, _ in warc.parse_records(bytes(file.content))]
    stored = {f["warc-record-id"]: f for f in records if f["warc-type"] == "response"}
    first, second = sorted((f for f in records if f["warc-type"] == "revisit"), key=lambda f: f["page-key"])
    assert len({f["warc-record-id"] for f in records}) == 5 and stored[first["warc-refers-to"]]["page-key"] == "2"
    assert first["warc-refers-to-target-uri"] == "http://a/2" and "warc-refers-to" not in second
    assert second["warc-refers-to-target-uri"] == "http://a/4" and second["warc-refers-to-date"] == second["warc-date"]


def test_archives_of_other_programs(spark, tmp_path):
    """A made-up archive with a request record, no space after the colon, and no fields of this library's own."""
    head = b"WARC/1.0\r\nWARC-Type:%b\r\nWARC-Record-ID:<urn:uuid:%b>\r\nWARC-Target-URI:http://a.example/\r\nContent-Length:%d\r\n\r\n"
    blocks = [(b"warcinfo", b"software: x\r\n"), (b"request", b"GET / HTTP/1.1\r\n\r\n"), (b"response", b"HTTP/1.1 200 OK\r\n\r\n<p>x</p>")]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(gzip.compress(head % (kind, kind, len(block)) + block + warc.END) for kind, block in blocks))
    row, = warc.read_archive(spark, str(tmp_path)).collect()
    assert (row.key, row.url, row.record_type, bytes(row.payload), row.length) == (None, "http://a.example/", "response", b"<p>x</p>", 8)


def test_archive_of_no_pages(spark, out_dir):
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{out_dir}/w")
    assert warc.read_archive(spark, f"{out_dir}/w").isEmpty()


def test_judged_answers(spark):
    """Made-up pairs: two answers, equal answers, no turns before them, and null answers."""
    rows = [(1, [("user", "Hi"), ("assistant", None), ("user", "?")], "yes", "no"), (2, [("user", "Hi")], "same", "same"),
            (3, None, "a", None), (4, [], None, None)]
    pairs = spark.createDataFrame(rows, "pair_id long, turns array<struct<role string, text string>>, chosen string, rejected string")
    out = preferences.format_preferences(preferences.answered_turns(pairs)).collect()
    found = {}
    for row in sorted(out, key=lambda r: (r.pair_id, r.turn)):
        text = row.rendered[row.trained_from:row.trained_to] if row.trained_from is not None else None
        found.setdefault((row.pair_id, row.part), []).append(text)
    assert found == {(1, "prompt"): [None] * 3, (1, "chosen"): ["yes"], (1, "rejected"): ["no"], (2, "prompt"): [None] * 2,
                     (3, "chosen"): ["a"], (3, "rejected"): [""], (4, "prompt"): [None]}
    assert preferences.format_preferences(preferences.answered_turns(pairs.limit(0))).isEmpty()
