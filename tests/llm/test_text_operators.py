"""Quality rules, exact and span deduplication, mixing and page texts against plain Python versions."""

import collections
import hashlib
import random
import re

import pytest
from connlens.llm.exact_dedup import group_equal_texts
from connlens.llm.html_text import extract_main_text, main_text
from connlens.llm.quality_rules import judge_documents, keep_good_documents
from connlens.llm.source_mix import mix_documents, source_targets
from connlens.llm.span_dedup import remove_repeated_spans

WORD = r"[^\x20\x09-\x0D]+"


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(n))


ODD = [(1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (None, "one two", "b"), (4, "long " * 30000, "b"), (4, "long " * 30000, "b")]


def test_exact_groups(make_docs):
    long = ". ".join(prose(i, 90) for i in range(40))
    rows = ODD + [(10, long, "a"), (9, long.replace(" ", "\n "), "b"), (8, long, "a"), (11, long + "x", "a"), (12, "x" + long, "a")]
    bare = lambda t: re.sub(r"[\x20\x09-\x0D]+", "", t or "")
    groups = collections.defaultdict(list)
    for i, t, _ in rows:
        groups[bare(t)].append((-len(t or ""), i is None, i or 0, i))
    expected = collections.Counter(
        (i, min(groups[bare(t)])[3], len(groups[bare(t)]), hashlib.sha256(bare(t).encode()).hexdigest()) for i, t, _ in rows
    )
    found = group_equal_texts(make_docs(rows)).collect()
    assert collections.Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)
    assert group_equal_texts(make_docs([])).count() == 0


def test_quality_statistics(make_docs):
    again = prose(5, 12)
    rows = ODD + [(20, f"{again} # & x\n{again}\nb\n\nb", "a"), (21, prose(6, 60), None), (22, " ".join([prose(7, 9)] * 9), "a")]
    found = collections.Counter(
        (r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        for r in judge_documents(make_docs(rows)).collect()
    )
    expected = collections.Counter()
    for i, t, _ in rows:
        words = re.findall(WORD, t or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = collections.Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = [x for x in (t or "").split("\n") if re.search(WORD, x)]
        expected[
            (i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)),
             len(covered), len(words) < 20 or 100 * len(covered) > 30 * len(words))
        ] += 1
    assert found == expected


def test_boilerplate_goes_and_copies_stay(make_docs):
    menu = "Home News Sports Weather Contact and imprint of this site"
    own = [(i, f"{menu}\n{prose(i, 40)}", "host") for i in range(99)]
    empty_shells = [(100 + i, f"{menu} {menu} {menu}\n{prose(200 + i, 1)}\n" + menu, "host") for i in range(30)]
    copies = [(500 + i, prose(999, 50), "host") for i in range(40)]
    kept = {r.doc_id: r for r in keep_good_documents(make_docs(own + empty_shells + copies)).collect()}
    assert set(kept) == {i for i, _, _ in own + copies}
    assert all(menu not in kept[i].text for i, _, _ in own)
    assert kept[500].text == copies[0][1] and kept[0]._doc == "x"


def test_copies_do_not_hide_or_make_boilerplate(make_docs):
    notice = "this notice stands below every page of the site and says nothing more"
    different = [(i, f"{prose(i, 60)}\n{notice}", "s") for i in range(40)]
    copied = [prose(77, 50), prose(78, 50), notice]
    copies = [(100 + i, "\n".join(copied), "s") for i in range(200)]
    # Near copies: one word of each line differs.
    words = [line.split() for line in copied[:2]]
    near = [(400 + i, "\n".join(" ".join([*w[:i % 50], f"new{chr(97 + i % 26)}", *w[i % 50 + 1 :]]) for w in words) + f"\n{prose(9, 30)}", "s") for i in range(120)]
    found = {r.doc_id: r for r in judge_documents(make_docs([*different, *copies, *near])).collect()}
    assert {i for i, r in found.items() if r.boilerplate} == set(range(40)) | set(range(100, 300))
    assert all(found[i].boilerplate == [2 if i >= 100 else 1] for i in [*range(40), *range(100, 300)])
    assert all(r.kept for r in found.values())


def test_repeated_spans(make_docs):
    shared = f"The first shared sentence has many words in it. The second one follows it right away! {prose(5, 30)}."
    rows = ODD + [(30, f"{prose(1, 9)}. {shared} {prose(2, 9)}.", "a"), (31, f"{prose(3, 9)}. {shared} {prose(4, 9)}.", "a"), (32, "No. Yes.", "a"), (33, "No. Yes.", "a")]
    found = {(r.doc_id, r.text): r.n_removed for r in remove_repeated_spans(make_docs(rows)).collect()}
    texts = {i: t for i, t in found}
    assert texts[30] == rows[6][1] and texts[32] == texts[33] == "No. Yes."
    assert "second one" not in texts[31] and prose(3, 9) in texts[31] and prose(4, 9) in texts[31]
    assert texts[1] is None and texts[2] == "" and texts[None] == "one two"
    assert len(texts[4]) < 200 and set(texts[4].split()) == {"long"}
    assert remove_repeated_spans(make_docs([])).count() == 0


def test_passages_inside_sentences(make_docs):
    """Of 51 words or more in a row, all but the ends go, wherever they stand; text found once stays."""
    passages = [prose(1000 + i, 51 + i).split() for i in range(30)]
    around = lambda i, k: (prose(100 * k + i, 5 + i).split(), prose(7000 + 100 * k + i, 40 - i).split())
    rows = []
    for i, passage in enumerate(passages):
        for k in range(3):
            before, after = around(i, k)
            rows.append((3 * i + k, " ".join(before + passage + after), "a"))
    rows += [(500 + i, f"{prose(2000 + i, 40)} {prose(3000, 20)} {prose(4000 + i, 40)}", "a") for i in range(30)]
    found = {r.doc_id: r.text for r in remove_repeated_spans(make_docs(rows)).collect()}
    for doc_id, text, _ in rows:
        if doc_id >= 500 or doc_id % 3 == 0:
            assert found[doc_id] == text
            continue
        passage, (before, after) = passages[doc_id // 3], around(*divmod(doc_id, 3))
        left = found[doc_id].split()
        assert left[: len(before)] == before and left[-len(after) :] == after
        assert len(left) - len(before) - len(after) <= len(passage) - 25


def test_targets_fill_up(spark):
    sizes = {"a": 100, "b": 10, "c": 1000, "d": 50, "é": 0, None: 400}
    found = {r.source: r.target for r in source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    weight = dict(zip(["a", "b", "c", "d", "é", None], [5, 2, 1, 5, 2, 1]))
    target, left, free = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values()), set(sizes)
    while left > 1e-9 and free:
        share = left / sum(weight[s] for s in free)
        left = 0.0
        for s in list(free):
            target[s] += share * weight[s]
            if target[s] >= 2 * sizes[s]:
                left += target[s] - 2 * sizes[s]
                target[s] = 2.0 * sizes[s]
                free.remove(s)
    assert all(abs(found[s] - target[s]) < 1e-6 for s in sizes), (found, target)


def test_mix_repeats_documents(make_docs):
    rows = [(i, prose(i, 20), "ab"[i % 2]) for i in range(1000, 1400)] + ODD
    mixed = mix_documents(make_docs(rows))
    assert mixed.columns == make_docs(rows).columns
    first, again = (collections.Counter(r.doc_id for r in mixed.collect()) for _ in range(2))
    assert first == again and max(first[i] for i in range(1000, 1400)) <= 2
    assert mix_documents(make_docs([])).count() == 0


# The pages below are made up for the tests.
PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header><a href=/>Site</a></header>
<nav><ul><li><a href=/a>Menu</a></li></ul></nav><div id="cookie-notice">We use cookies, and more.</div>
<div class="wrap"><div class="story"><h1>Big &amp; <b>bold</b></h1><p>First   paragraph, with commas, and text.<p>Second one&#33; It is long enough, too.
<ul><li>a point</li></ul></div><div class="sidebar">Other news</div></div>
<section class="comments"><p>I think, as a reader, that this is a very long comment.</p></section><form>Mail</form><footer>&copy; us</footer>"""


def test_main_text(spark):
    text = "Big & bold First paragraph, with commas, and text. Second one! It is long enough, too. a point"
    assert main_text(PAGE) == text
    assert main_text("plain  words") == "plain words" and main_text("<p>short") == "short"
    assert main_text("<div>" * 5000 + "deep") == "deep"
    pages = spark.createDataFrame([(1, PAGE, "old"), (2, None, None), (3, "", ""), (1, PAGE, "old")], "page_id int, html string, text string")
    assert sorted((r.page_id, r.text, r.n_chars) for r in extract_main_text(pages).collect()) == [
        (1, text, len(text)), (1, text, len(text)), (2, "", 0), (3, "", 0)
    ]


def test_head_without_closing_tag():
    text = "The first paragraph, which is long enough. And the second one."
    body = "<p>The first paragraph, which is long enough.<p>And the second one."
    for start in ("<body>", "<body class=x><div>", "<div>", ""):
        assert main_text(f"<html><head><meta charset=utf-8><title>T</title><style>p {{}}</style>{start}{body}") == text
    assert main_text(f"<head><title>T</title>Plain text, which ends the head. {body}") == f"Plain text, which ends the head. {text}"
    assert main_text(f"<head><noscript><img src=x></noscript><title>T</title></head><body>{body}") == text


def test_article_spread_over_sections():
    long = [f"Paragraph {i} is long, has commas, and goes on: {prose(i, 50)}." for i in range(10)]
    short = [f"A closing remark of some length, number {i}, which belongs to the article like all the others." for i in range(2)]
    paragraphs = lambda texts: "".join(f"<p>{t}</p>" for t in texts)
    sections = [paragraphs(long), "<h2>Results</h2>", "<table><tr><td>1<td>2</table>", "<ul><li>one</li></ul>", paragraphs(short)]
    links = "<div><a href=/a>Another page of this site</a> <a href=/b>And one more</a></div>"
    text = " ".join([*long, "Results 1 2 one", *short])
    for wrap in ("<div>{}</div>", "<div><div>{}</div></div>"):
        page = "".join(wrap.format(x) for x in sections)
        assert main_text(f"<body>{links}<div>{page}</div>{links}</body>") == text
    loose = f"<div>{paragraphs(long)}</div>Loose text with <a href=/c>a link</a> in it.<div>{paragraphs(short)}</div>{links}"
    assert main_text(loose) == " ".join([*long, "Loose text with a link in it.", *short])


TEXT = "<p>" + "The article says a lot of things, and then, in the end, some more. " * 8 + "</p>"
OTHER = "<p>" + "Other words that nobody asked for, really, not one of them at all. " * 3 + "</p>"


@pytest.mark.parametrize("name", ["no-sidebar", "has-comments", "social-issues", "share-market-news", "sidebar"])
def test_names_around_the_article(name):
    assert main_text(f'<div class="{name}"><h1>T</h1>{TEXT}{TEXT}</div>').count("article") == 16
    assert main_text(f'<body class="{name}"><div id="{name}"><article>{TEXT}</article></div>').count("article") == 8


@pytest.mark.parametrize("name", ["header", "site-footer", "promoted-links", "replies", "sidebar", "relatedPosts", "comments"])
def test_named_parts_beside_the_article(name):
    for inner, count in ((f'<div class="text">{TEXT}{TEXT}</div>', 16), (f"<article>{TEXT}</article>", 8)):
        text = main_text(f'<div class="{name}">{OTHER}</div>{inner}<div class="{name}"><article>{OTHER}</article></div>' if count == 8 else f'<div class="{name}">{OTHER}</div>{inner}')
        assert "nobody" not in text and text.count("article") == count
