"""The text jobs on small invented rows, against plain Python that does the same
by brute force. Names, numbers and addresses in them are made up for the tests."""

from __future__ import annotations

import random

import struct
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from claimkit.llm.batches import tokenizer_path
from claimkit.llm.bpe import WORD_MODEL, encode_texts
from claimkit.llm.decontaminate import ItemIndex, find_leaks, split_answer
from claimkit.llm.disclosure import find_personal_data, span_report
from claimkit.llm.line_rules import clean_lines
from claimkit.llm.main_text import main_text
from claimkit.llm.near_duplicates import near_duplicates
from claimkit.llm.repeats import remove_repeats
from claimkit.llm.token_counts import BYTE_MODEL, Counter as TokenCounter, count_spliced, count_tokens
from claimkit.llm.token_files import read_index, read_token_files, write_index, write_token_files
from claimkit.llm.url_lists import build_cascade, judge_urls
from claimkit.llm.near_duplicates import saved
from corpus_pipeline import near_dedup

SCHEMA = "doc_id long, text string, n_tokens string"
ODD = [None, "", " \n\t", "a", "It's <|endoftext|> 12é\x1c 日本 👍🏽", "x" * 40_000, "ab " * 20_000, "same", "same"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "clash") for i, t in enumerate(ODD)] + [(7, "same", "clash"), (None, "no id", None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_encoding_equals_the_library(odd):
    library = Tokenizer.from_file(tokenizer_path(WORD_MODEL))
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    rows = encode_texts(odd).collect()
    assert len(rows) == odd.count()
    for r in rows:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.token_ids, r.decoded) == (ids, library.decode(ids, skip_special_tokens=False))


def test_counts_equal_the_library(odd):
    library = Tokenizer.from_file(tokenizer_path(BYTE_MODEL))
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    for r in count_tokens(odd).collect():
        n = len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 512)


def test_spliced_counts_with_tiny_chunks():
    counter = TokenCounter(tokenizer_path(BYTE_MODEL))
    starts = lambda part: [a for a, _ in counter._encode(part).offsets]
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choice("abst'12 .\n\té\x1c") for _ in range(rng.randint(0, 150)))
        assert count_spliced(text, starts, 16, 3) == len(starts(text))


def test_token_files_round_trip(spark, odd, tmp_path):
    library = Tokenizer.from_file(tokenizer_path(WORD_MODEL))
    write_token_files(odd, f"{tmp_path}/files")
    write_index(spark, f"{tmp_path}/files", f"{tmp_path}/index")
    index = read_index(spark, f"{tmp_path}/index")
    rows = index.orderBy("start").collect()
    ordered = sorted(odd.collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id)
    start = 0
    for row, doc in zip(rows, ordered, strict=True):
        ids = [*library.encode(doc.text or "", add_special_tokens=False).ids, 2]
        check = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc.doc_id, start, len(ids), check)
        start += len(ids)
    chosen = read_token_files(spark, f"{tmp_path}/files", index.where("doc_id = 4")).collect()
    assert [r.doc_id for r in chosen] == [4]


def test_line_rules(spark, odd):
    prose = " ".join(f"word{i}" for i in range(80)) + "."
    texts = [prose, f"{prose}\nAll rights reserved.\nHome | News | About | Help", "Menu | Shop | " * 40, "a b c " * 40]
    rows = clean_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True, True, False, False]
    assert rows[1].clean_text == prose
    assert rows[3].n_repeat_words == 120
    assert clean_lines(odd).count() == odd.count()


def test_prose_lines_with_a_symbol_or_a_notice_phrase_stay(spark):
    prose = [
        "Sales rose 5% in May.",
        "Sales rose 5% and costs 3%.",
        "* two eggs",
        "The old tugboat is powered by a diesel engine that was built in the harbour town.",
        "She read the privacy policy twice before she gave the library her new address.",
    ]
    notices = [
        "© 2020 Weil Harbour Ltd. All rights reserved.",
        "This site uses cookies to improve your visit.",
        "Released under the MIT License.",
        "By using this site, you agree to the Terms of Use and Privacy Policy.",
        "Powered by HarbourPress",
        "*** ### ***",
    ]
    docs = spark.createDataFrame([(0, "\n".join(prose + notices))], "doc_id long, text string")
    assert clean_lines(docs).first().clean_text.split("\n") == prose


def test_menus_with_one_entry_per_line_go(spark):
    prose = "The members of the band were:\nJohn\nPaul\nGeorge\n\nThey met in the harbour town\nLater\nand played there."
    menu = "Home\nAbout us\n\nContact\nTerms & Conditions"
    dump = "\n".join(f"Entry{i}" for i in range(80))
    texts = [f"{menu}\n{prose}\n首页\n关于我们\n联系", dump]
    rows = clean_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert rows[0].clean_text.strip() == prose
    assert (rows[1].clean_text, rows[1].base_failed, rows[1].kept) == ("", False, False)


def test_near_duplicates_equal_brute_force(spark, odd):
    rng = random.Random(4)
    texts = []
    for _ in range(2):
        base = [f"w{rng.randrange(3000)}" for _ in range(120)]
        for k in range(60):
            words = base[: rng.randint(80, 120)] if k % 3 == 0 else list(base)
            for _ in range(rng.randint(0, 7)):
                words[rng.randrange(len(words))] = f"w{rng.randrange(3000)}"
            texts.append(" ".join(words))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(group))
    found = {(r.doc_id, r.component_id) for r in near_duplicates(odd).collect()}
    assert {(0, 0), (1, 1), (2, 2), (7, 7), (8, 7), (None, None)} <= found


def test_one_document_stays_of_each_group_if_ids_repeat_or_lack(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(100))
    rows = [(5, text("a")), (6, text("a")), (5, text("b")), (None, text("c")), (None, text("c") + " end")]
    left = near_dedup(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id or 0, r.text[0]) for r in left) == [(0, "c"), (5, "a"), (5, "b")]


def test_repeats_equal_brute_force(spark):
    rng = random.Random(5)
    base = "".join(rng.choice("abcdé ") for _ in range(1500))
    texts = ["ab" * 450, "c" * 401, None, base, base[:600] + "x" + base[600:], "q" + base[100:505], base[900:] + base[:450]]
    data = [(t or "").encode() for t in texts]
    count = Counter(t[s : s + 400] for t in data for s in range(len(t) - 399))
    rows = remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in rows:
        text = data[r.doc_id]
        gone = {b for s in range(len(text) - 399) if count[text[s : s + 400]] > 1 for b in range(s, s + 400)}
        assert r.kept_bytes == bytes(c for b, c in enumerate(text) if b not in gone)


def test_leaks(spark, odd):
    item = "What is the tallest tower in the harbour town of Weil? It is the old lighthouse on the northern pier."
    items = split_answer(spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string"))
    filler = " ".join(f"w{i}" for i in range(300))
    texts = [f"{filler} {item.upper()} {filler}", filler, item[:54], None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()] == [(0, 1)]
    assert find_leaks(odd, items).count() == 0
    assert find_leaks(docs, items.limit(0)).count() == 0


def test_a_passage_without_its_last_sentence_is_a_leak():
    passage = " ".join(f"word{i}" for i in range(40)).encode()
    found = lambda text, is_text: set(ItemIndex([(1, passage + b".", b"So it was.", is_text)]).search(text))
    assert found(passage, True) == found(passage + b". So it is.", True) == {1}
    assert found(passage, False) == found(passage[:150], True) == set()
    assert found(passage + b". So it was.", False) == {1}


def test_personal_data(spark, odd):
    text = "Write to jo@example.org or +1 (743) 555-3824, card 4111 1111 1111 1111, host 10.0.0.256 and 10.0.0.25"
    docs = spark.createDataFrame([(0, text), (1, None), (2, "1 " * 20_000), (3, "a" * 50_000)], "doc_id long, text string")
    found = find_personal_data(docs)
    row = found.where("doc_id = 0").first()
    assert row.masked == "Write to [EMAIL] or [PHONE], card [CARD], host 10.0.0.256 and [IP]"
    assert span_report(found).where("spans = ''").count() == 3
    assert find_personal_data(odd).count() == odd.count()


def test_terms_that_disclose_a_person(spark):
    places = ["rain", "wind", "snow", "sun"]
    rows = [(i, f"the zorbland owner wrote from jo@example.org about {w} today") for i, w in enumerate(places)]
    rows += [(9 + i, f"nothing {i} about the owner today, who wrote from home") for i in range(60)]
    masked = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 0").first().masked
    assert masked == "the [TERM] owner wrote from [EMAIL] about rain today"


def test_a_name_beside_a_single_address_is_masked(spark):
    rows = [(0, "you can ask Ann at ann.x@example.org about the rain")]
    rows += [(1 + i, f"you can ask {i} at home about the rain") for i in range(200)]
    masked = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 0").first().masked
    assert masked == "you can ask [TERM] at [EMAIL] about the rain"


def test_copies_do_not_hide_a_disclosing_term(spark):
    rows = [f"the zorbland owner {i} wrote from jo@example.org today" for i in range(5) for _ in range(100)]
    rows += [f"the owner {i} wrote from home today" for i in range(500)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert find_personal_data(docs).where("masked like '%zorbland%'").isEmpty()


def test_main_text():
    page = (
        "<html><head><title>T</title><script>x='<p>'</script></head><body><nav><a href=/>Home</a></nav>"
        "<article><h1>Title</h1><p>One &amp;\n two<br>three</p><div class='comments'><p>Nice!</p></div>End.</article>"
        "<footer>&copy; 2020</footer>"
    )
    assert main_text(page) == "Title\nOne & two three\nEnd."
    assert [main_text(p) for p in ("", "<", "<p", "<!-- x")] == [""] * 4


def test_link_lists_and_notices_go_within_an_article():
    more = "<h2>More stories</h2><ul><li><a href='/1'>More story one</a></li><li><a href='/2'>More story two</a></li></ul>"
    page = (
        "<article><h1>Title</h1><p><a href='/c'>The whole report is here.</a></p><p>Short.</p><div><a href='/a'>Home</a> <a href='/b'>News</a></div>"
        "<p>He read the <a href='/d'>privacy policy</a> and the news"
        " to the end, then he left the house.</p><div>This site uses cookies to improve your visit.</div><p>End.</p>"
        f"{more}<h2>Sources</h2><p>One book.</p>{more}</article>"
    )
    assert main_text(page).split("\n") == [
        "Title",
        "The whole report is here.",
        "Short.",
        "He read the privacy policy and the news to the end, then he left the house.",
        "End.",
        "Sources",
        "One book.",
    ]


@pytest.mark.parametrize(
    "frame",
    [
        "<div class='with-sidebar'>{}</div>",
        "<div style='overflow:hidden'>{}</div>",
        "<form id='page'>{}</form>",
        "<div class='widget'>{}</div>",
    ],
)
def test_an_article_counts_in_any_frame(frame):
    article = (
        "<article><header class='entry-header'><h1>Title</h1></header><p>One two.</p>"
        "<h2 id='related-work'>Related work</h2><p>Three.</p></article>"
    )
    assert main_text(frame.format(article)) == "Title\nOne two.\nRelated work\nThree."


def test_articles_beside_the_article_stay_out():
    page = (
        "<article><p>One.</p></article><div id='comments' class='comments-area'><article><p>Nice!</p></article></div>"
        "<aside><article><p>Read this too.</p></article></aside><div hidden><p>Secret.</p></div>"
    )
    assert main_text(page) == "One."


@pytest.mark.parametrize(
    "paragraph",
    [
        "Старый маяк стоит на северном причале, и каждый вечер смотритель зажигает в нём большую лампу.",
        "Stara latarnia stoi przy północnym molo, gdzie latarnik każdego wieczoru zapala wielką lampę dla statków.",
        "古い灯台は北の桟橋に立っていて、灯台守は毎晩大きなランプをともします。",
        "المنارة القديمة تقف على الرصيف الشمالي، وفي كل مساء يشعل الحارس المصباح الكبير للسفن القادمة.",
    ],
)
def test_main_text_in_other_languages(paragraph):
    links = "".join(f"<a href='/{i}'>{paragraph[:20]}</a> " for i in range(8))
    page = f"<body><div>{links}</div><div><p>{paragraph}</p><p>{paragraph * 3}</p></div><div>{links}</div>"
    assert main_text(page) == f"{paragraph}\n{paragraph * 3}"


def test_cascade_is_exact(spark, tmp_path):
    keys = spark.range(20_000).selectExpr("cast(id as string) as key", "id % 7 = 0 as listed")
    keys = saved(spark, keys, f"{tmp_path}/keys")
    depth = build_cascade(keys).depth(spark, keys.key)
    assert keys.where((depth % 2 == 1) != keys.listed).isEmpty()
    pages = spark.createDataFrame([(1, "http://A.b/c?d"), (2, None), (3, "no url")], "page_id long, url string")
    rows = judge_urls(pages, spark.createDataFrame([("a.b",)], "host string"), ()).orderBy("page_id").collect()
    assert [(r.host, r.path, r.verdict) for r in rows] == [("a.b", "/c", "block"), ("", "", "allow"), ("", "", "allow")]
