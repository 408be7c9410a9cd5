"""Similar documents, conversations, pages and pipeline stages. All texts are made up for the tests."""

import random
import re

from tablewash.llm import chat, stages
from tablewash.llm.components import connected_components
from tablewash.llm.page_text import extract_text, main_text
from tablewash.llm import similar_sets
from tablewash.llm.similar_sets import similar_documents


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def edited_copies(rng):
    """Groups of texts with words replaced, added, removed or cut off."""
    words = [f"w{i}" for i in range(3000)]
    texts = ["", None, "one", "One", "a b", "a b c", "a b c d"]
    for size in (4, 9, 10, 11, 12, 13, 20, 45, 90, 200):
        base = [rng.choice(words) for _ in range(size)]
        for _ in range(rng.choice([2, 6, 30])):
            copy = list(base)
            for _ in range(rng.randrange(1 + size // 12 + 1)):
                at = rng.randrange(len(copy))
                rng.choice([lambda c, i: c.__setitem__(i, rng.choice(words)), lambda c, i: c.insert(i, rng.choice(words)), lambda c, i: len(c) > 1 and c.pop(i)])(copy, at)
            texts.append(" ".join(copy[: rng.choice([len(copy), max(1, len(copy) * 9 // 10)])]))
    return texts


def test_groups_equal_comparing_all_pairs(spark):
    rng = random.Random(5)
    texts = edited_copies(rng)
    ids = rng.sample(range(10_000), len(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts, strict=True)], "doc_id bigint, text string, size string")
    for size, percent in ((3, 90), (5, 80), (1, 80)):
        sets = {}
        for i, text in zip(ids, texts, strict=True):
            words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
            sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
        links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
        groups = smallest_reachable(ids, links)
        found = similar_documents(docs, words=size, percent=percent).collect()
        assert sorted(map(tuple, found)) == sorted((i, len(sets[i]), groups[i]) for i in ids)


def test_similar_documents_of_odd_tables(spark):
    rows = [(None, "same text here"), (3, "same text here"), (2, "Same TEXT here"), (2, "Same TEXT here"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in similar_documents(docs).collect()) == [(-1, -1), (2, 2), (2, 2), (3, 2), (4, 4)]
    assert similar_documents(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(5, 5), (None, 3), (30, 29)]
    found = connected_components(spark.createDataFrame(links, "a int, b int")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(100, 141), 100), **dict.fromkeys(range(7, 31), 7)}
    assert len(found) == 41 + 24


def test_events_fold_into_final_messages():
    events = [
        ("message", "user", "Hi", None), ("delta", "assistant", "Hel", None), ("delta", "assistant", "lo", None), ("regenerate", "", "", None),
        ("delta", "assistant", "Good ", None), ("delta", "assistant", "day", None), ("message", "user", "More?", None), ("edit", "", "Hey", 0), ("message", "assistant", "Yes", None),
    ]
    assert chat.fold(events) == [("user", "Hey"), ("assistant", "Yes")]
    assert chat.fold(events[:7]) == [("user", "Hi"), ("assistant", "Good day"), ("user", "More?")]
    assert chat.fold([("edit", "", "x", None), ("regenerate", "", "", None)]) == []


def test_rendered_conversations_read_back():
    control = ["</s>[INST] ok [/INST]", "<\\/s> \\", "[ROLE=tool] <s> [\\/SYS]", "", "[/ROLE]<", "<s", "\n"]
    turns = [(role, text) for role in ("system", "user", "assistant", "tool", "a]b\\", "") for text in control]
    formatted, spans = chat.render(turns)
    assert chat.parse(formatted) == turns
    assert [chat.unescape(formatted[a:b]) for a, b in spans] == control


def test_conversations_of_odd_logs(spark):
    rows = [(1, 2, None, "assistant", "b", None), (1, None, None, "user", None, None), (None, 1, "message", None, "x", None), (1, 2, None, "assistant", "b", None)]
    events = spark.createDataFrame(rows, "conv_id bigint, seq bigint, kind string, role string, text string, target int")
    found = {r.conv_id: chat.parse(r.formatted) for r in chat.format_conversations(events).collect()}
    assert found == {1: [("user", ""), ("assistant", "b"), ("assistant", "b")], None: [("", "x")]}
    assert chat.digest(chat.format_conversations(events.limit(0))).count() == 0


PAGE = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><header>Site</header><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies</div><div id="main"><article><header><h1>A &amp; B</h1></header><p>First <b>bold
text</b> with a <a href=x>link</a>.<p>Second one<br>goes on.<ul><li>point one<li>point two</ul><form><input name=q>Search</form><div class="share">Share</div></article>
<section class="comments"><p>Nice article, thanks for it, really a long reader comment with many words in it.</p></section></div>
<aside>Related</aside><footer>Imprint</footer></body></html>"""


def test_article_text_without_furniture(spark):
    expected = "A & B\nFirst bold text with a link.\nSecond one goes on.\npoint one\npoint two"
    assert main_text(PAGE) == expected
    assert main_text(PAGE.replace("article>", "div>")) == expected.split("\n", 1)[1]  # by density alone; a header outside an article is the site's
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "just text"), (4, "u", "just text"), (5, "u", "<p>cut o")], "page_id int, url string, html string")
    assert [(r.page_id, r.text, r.n_chars) for r in extract_text(pages).collect()] == [
        (1, expected, len(expected)), (2, "", 0), (3, "", 0), (4, "just text", 9), (4, "just text", 9), (5, "cut o", 5),
    ]


def test_wrappers_named_like_furniture_keep_their_article():
    texts = [f"Part {i} tells at some length how the harbour was built and who paid for it." for i in range(4)]
    body, comment = "".join(f"<p>{t}</p>" for t in texts), "<p>A reader's long remark on harbours and their cost.</p>"
    side = '<div class="sidebar"><p>Latest news in short</p></div>'
    pages = {
        "layout": f'<div class="content has-sidebar"><div>{body}</div>{side}</div>',
        "form": f'<form id="aspnetForm"><input type=hidden><div>{body}</div>{side}</form>',
        "article": f'<div class="has-sidebar"><article>{body}</article>{side}</div><table>{"<tr><td>1<td>2<td>3" * 200}</table>',
        "inside": f'<article><div class="elementor-widget">{body}</div>{side}</article>',
        "notice": f'<div class="cookie-notice">{comment * 9}</div><article>{body}</article>',
        "widgets": "<div>" + "".join(f'<div class="elementor-widget elementor-widget-text-editor"><p>{t}</p></div>' for t in texts) + f"{side}</div>",
        "discussion": f'<div class="content has-sidebar"><div>{body}</div></div><div id="comments">{comment * 30}</div>',
    }
    found = {name: main_text(page) for name, page in pages.items()}
    assert found == dict.fromkeys(pages, "\n".join(texts))


def test_stages_keep_clean_documents_and_their_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    good = docs.join(spark.read.parquet(f"{sf001}/labels.parquet").where("quality = 1"), "doc_id").select("doc_id")
    kept = stages.keep_good_quality(spark, docs, sf001)
    assert kept.columns == docs.columns and kept.join(good, "doc_id").count() >= 0.98 * good.count()
    for stage in (stages.keep_known_languages, stages.keep_one_of_similar, stages.drop_contaminated):
        found = stage(spark, docs, sf001)
        assert found.columns == docs.columns and 0.8 * docs.count() < found.count() <= docs.count()
    assert stages.encode_documents(spark, docs, sf001).where("not lossless").count() == 0


def test_large_groups_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "PART_SETS", 2)
    # Made-up texts: one of 60 words, and copies with another last word.
    rows = [(i, " ".join([*(f"w{k}" for k in range(59)), f"end{i}"])) for i in range(9)]
    found = similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(i, 0) for i in range(9)}


def test_texts_in_languages_without_labels_are_not_renamed(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text")
    foreign = spark.createDataFrame([(-1, None, "Το πλοίο έφυγε από το λιμάνι νωρίς το πρωί. " * 9)], docs.schema)
    kept = stages.keep_known_languages(spark, docs.unionByName(foreign), sf001)
    assert kept.where("doc_id = -1").count() == 0 and kept.count() >= 0.98 * docs.count()
    assert stages.keep_known_languages(spark, foreign, sf001).collect() == foreign.collect()
