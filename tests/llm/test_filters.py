import re
from collections import Counter

import pytest

from postlens.llm.line_rules import apply_line_rules, judge_lines
from postlens.llm.url_templates import Rule, filter_urls, judge_urls, reject_templates, template_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def passes(text):
    n, chars, symbols, repeated, _, failed = measures(text)
    lines = sum(1 for x in (text or "").split("\n") if WORD.search(x))
    return not failed and 3 * n <= chars <= 10 * n and symbols <= 0.1 * chars and repeated <= 0.3 * lines


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_measures_equal_plain_counting(spark, data_root, size):
    folder = f"{data_root}/{size}"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = judge_lines(spark, folder).collect()
    assert {r.doc_id: tuple(r[1:7]) for r in rows} == {d: measures(t) for d, t in texts.items()}
    assert {r.doc_id: r.kept for r in rows if not r.n_common_words} == {r.doc_id: passes(texts[r.doc_id]) for r in rows if not r.n_common_words}


def test_common_lines_deplete_documents(make_docs):
    menu = "Home | About us | Contact | Imprint 2024 | Terms of use and privacy"
    own = [" ".join(f"w{i:03}x{k}" for k in range(30)) for i in range(12)]
    rows = [(i, f"{menu.upper()}\n{own[i]}", "a", None) for i in range(12)]
    rows += [(20, f"{menu}\nonly a few own words", "a", None), (21, menu, "b", None), (22, None, None, None), (23, "\n \n", "a", None)]
    rows += [(i, own[0], "c", None) for i in range(30, 50)] + [(24, "é" * 200_000, "a", None)]
    rows = {r.doc_id: r for r in apply_line_rules(make_docs(rows), least=5).collect()}
    assert {(rows[i].kept, rows[i].n_common_words) for i in range(12)} == {(True, 15)}
    assert not rows[20].kept and not rows[20].base_failed
    assert rows[21].kept and not rows[22].kept and not rows[23].kept
    assert all(rows[i].kept for i in range(30, 50))  # copies of one text, not a common line
    assert apply_line_rules(make_docs([])).count() == 0


def test_every_rule_judges_whole_texts_and_what_is_left(make_docs):
    plain = " ".join(f"word{i:02}" for i in range(20))
    texts = [plain, plain.replace(" ", "### "), " ".join("abcdefghijklm"), plain.replace(" ", "longer"), "\n".join([plain, "yes", "yes", "yes"]), None]
    found = {r.doc_id: r for r in apply_line_rules(make_docs(texts)).collect()}
    assert [found[i].kept for i in range(6)] == [True, False, False, False, False, False]
    assert [found[i].base_failed for i in range(6)] == [False, False, False, True, False, True]
    menu = "Our shop - all about us, terms of use and privacy"
    rows = [(i, f"{menu}\n{plain} own{i}", "a", None) for i in range(10)] + [(10, f"{menu}\n\nonly nine words are left of this short text", "a", None)]
    found = {r.doc_id: r for r in apply_line_rules(make_docs(rows), least=5, remaining=0.4).collect()}
    assert found[3].text == f"{plain} own3" and found[3].kept
    assert found[10].text == "\nonly nine words are left of this short text" and not found[10].base_failed and not found[10].kept


def test_rules_on_every_page(spark, small_dir):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    rows = judge_urls(spark, small_dir).collect()
    assert len(rows) == len(urls)
    for r in rows:
        rest = urls[r.page_id].split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        fits = [x for x in rules if f".{host}".endswith("." + x.split("/")[0]) and path.startswith(x[x.index("/") :])]
        rule = max(fits, key=len, default=None)
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert rule is None or r.verdict == rules[rule]


def test_odd_addresses(spark):
    urls = [None, "", "x.net/a", "HTTP://A.Net", "http://a.NET/É?x=://b.org/fr/", "ftp://net/en/#a", "a://b://c.org/fr/", "http://notnet/"]
    pages = spark.createDataFrame([(i, u, "h", "z") for i, u in enumerate(urls)], "page_id long, url string, host string, path string")
    rows = {r.page_id: (r.host, r.path, r.rule) for r in filter_urls(pages, [Rule("block", "net", "/"), Rule("allow", "org", "/fr/")]).collect()}
    assert rows == {
        0: ("", "", None),
        1: ("", "", None),
        2: ("", "", None),
        3: ("a.net", "", None),
        4: ("a.net", "/É", "net/"),
        5: ("net", "/en/", "net/"),
        6: ("b:", "//c.org/fr/", None),
        7: ("notnet", "/", None),
    }
    assert filter_urls(pages.limit(0), []).count() == 0


def test_agreeing_branches_cover_their_unlabelled_siblings(spark):
    rows = [("h", ["", "buy", "*"], 1)] * 20 + [("h", ["", "win", "*"], 1)] * 20 + [("h", ["", "new", "*"], None)] * 9
    rows += [("h", ["", "doc", "*"], 0)] * 1 + [("g", ["", "buy", "*"], 1)] * 20 + [("g", ["", "new", "*"], None), ("k", [""], 0), ("k", ["", "a"], 0)]
    frame = spark.createDataFrame(rows, "host string, template array<string>, bad int")
    found = {(r.host, "/".join(r.template)): r.rejected for r in reject_templates(frame).collect()}
    assert found[("h", "/buy/*")] and found[("h", "/win/*")] and found[("h", "/new/*")] and not found[("h", "/doc/*")]
    assert found[("g", "/buy/*")] and not found[("g", "/new/*")] and not found[("k", "/a")]


def test_branches_are_merged_at_any_level(spark):
    deep = ["", *"abcdefgh"]
    rows = [("h", [*deep, "buy", "*"], 1)] * 20 + [("h", [*deep, "win", "*"], 1)] * 20 + [("h", [*deep, "new", "*"], None)]
    frame = spark.createDataFrame(rows, "host string, template array<string>, bad int")
    assert {r.template[-2]: r.rejected for r in reject_templates(frame).collect()} == {"buy": True, "win": True, "new": True}


def test_templates_are_judged_by_other_hosts(spark):
    rows = [("a", ["", "win", "*"], 1)] * 30 + [("b", ["", "win", "*"], None), ("b", ["", "doc", "*"], None), ("b", ["", "new", "*"], None)]
    rows += [("a", ["", "doc", "*"], 0)] * 30 + [("c", ["", "win", "*"], 0)] * 5
    frame = spark.createDataFrame(rows, "host string, template array<string>, bad int")
    found = {(r.host, r.template[1]): r.rejected for r in reject_templates(frame).collect()}
    assert found == {("a", "win"): True, ("b", "win"): True, ("c", "win"): False, ("a", "doc"): False, ("b", "doc"): False, ("b", "new"): False}


def test_pages_outside_the_rules_are_rejected_too(spark, data_root):
    rows = [r for r in judge_urls(spark, f"{data_root}/sf0.01").collect() if r.rule is None]
    verdicts = {(r.path.split("/")[1], r.verdict) for r in rows}
    # Labelled pages below /es/ are all bad, those below /en/ all good.
    assert ("es", "block") in verdicts and ("en", "allow") in verdicts and ("en", "block") not in verdicts


def test_identifiers_become_wildcards(spark):
    segments = {"9f86d081": "*", "12345678ab": "*", "9f86d081.html": "*.html", "2024-01-31": "*", "page12": "page*", "deadbeef": "deadbeef", "news": "news", "": ""}
    frame = spark.createDataFrame([(s,) for s in segments], "path string")
    assert {r.path: r.template for r in frame.select("path", template_of(frame.path).alias("template")).collect()} == {s: [t] for s, t in segments.items()}
