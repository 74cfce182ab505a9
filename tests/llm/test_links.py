"""Near lines, near documents and quoted replies against plain Python versions."""

import random

from pyspark.sql import functions as F
from connlens.llm.line_dedup import edit_distances, letter_counts, near_lines, remove_repeated_lines, repeated_lines
from connlens.llm.quote_threads import rebuild_conversations


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def edited(draw, text, edits, letters="abcé "):
    text = list(text)
    for _ in range(edits):
        k, kind = draw.randrange(len(text) + 1), draw.randrange(3)
        text[k : k + (kind > 0)] = [] if kind == 2 else [draw.choice(letters)]
    return "".join(text)


def test_edit_distance_and_edit_join(spark):
    draw = random.Random(3)
    lines = ["".join(draw.choices("abcé ", k=draw.randint(0, 30))) for _ in range(120)]
    pairs = [(x, edited(draw, x, draw.randint(0, 4))) for x in lines]
    for r in edit_distances(spark.createDataFrame(pairs, "a string, b string"), "a", "b").collect():
        assert r.edits == (distance(r.a, r.b) if distance(r.a, r.b) <= 2 else None), r
    texts = sorted({t for p in pairs for t in p if len(t) > 3})
    df = spark.createDataFrame([(t,) for t in texts], "line string").withColumn("line_hash", F.xxhash64("line"))
    name = {r.line: r.line_hash for r in df.collect()}
    expected = {tuple(sorted((name[a], name[b]))) for i, a in enumerate(texts) for b in texts[i + 1 :] if distance(a, b) <= 2}
    assert {(r.a, r.b) for r in near_lines(df).collect()} == expected


def test_repeated_lines_go(make_docs):
    line = "This line stands in several documents."
    rows = [(1, f"{line}\nown text of the first", "a"), (2, f"another beginning here\n  {line}", "a"), (3, line.replace("several", "severel"), "b"),
            (4, "short\nshort", "a"), (5, None, "a"), (6, "", "a"), (None, line, "a")]
    found = {r.doc_id: r.text for r in remove_repeated_lines(make_docs(rows)).collect()}
    assert found == {1: rows[0][1], 2: "another beginning here", 3: "", 4: "short\nshort", 5: None, 6: "", None: ""}
    assert remove_repeated_lines(make_docs([])).count() == 0


def test_short_lines(make_docs):
    rows = [(i, f"Share\n own line {chr(97 + i % 26) * (5 + i)}\nEnd {i % 60}", "a") for i in range(110)]
    found = {r.doc_id: r.repeats for r in repeated_lines(make_docs(rows)).collect()}
    # The menu word repeats the first document's, and the last line that of 60 documents before.
    assert 0 not in found and all(found[i][0][:5] == (0, 0, 0, 0, 110) for i in range(1, 110))
    assert all(any(r[:5] == (2, 0, i - 60, 2, 2) for r in found[i]) for i in range(60, 110))
    texts = {r.doc_id: r.text for r in remove_repeated_lines(make_docs(rows)).collect()}
    assert texts[0].startswith("Share\n") and not any(texts[i].startswith("Share") for i in range(1, 110))
    assert texts[100].endswith("\nEnd 40")


def test_conversations(spark):
    # Made-up messages.
    rows = [
        ("a", 1, "Ann", "Shall we meet?\nAt noon?"), ("b", 2, "Bob", "Bob and Ann wrote:\n> shall we  meet?\nYes."),
        ("c", 3, "Ann", ">> Shall we meet?\n> Yes.\nFine"), ("d", 4, "Cy", "> Lost words\nWhat?"), ("e", 5, "Cy", "> > At noon?\nI can't"),
        ("f", 6, None, None), (None, 7, "Di", "> Fine\nno id"), ("g", None, "Di", "> Fine\nno time"),
    ]
    messages = spark.createDataFrame(rows, "message_id string, sent int, author string, text string")
    found = {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.text) for r in rebuild_conversations(messages).collect()}
    assert found == {
        "a": ("a", 0, None, "Shall we meet?\nAt noon?"), "b": ("a", 1, "a", "Yes."), "c": ("a", 2, "b", "Fine"), "d": ("d", 0, None, "What?"),
        "e": ("a", 1, "a", "I can't"), "f": ("f", 0, None, ""), None: (None, None, None, "no id"), "g": ("g", 0, None, "no time"),
    }
    assert rebuild_conversations(messages.limit(0)).count() == 0


def test_ids_sent_twice_form_no_circle(spark):
    # Made-up messages; each answers the next one round, which only works because "a" was sent twice.
    rows = [("a", 1, "Ann", "first words"), ("b", 2, "Bob", "> first words\nsecond words"), ("c", 3, "Cy", "> second words\nthird words"),
            ("a", 4, "Ann", "> third words\nfourth words")]
    chain = [(f"m{i}", 10 + i, "Di", f"> line number {i - 1}\nline number {i}") for i in range(20)]
    messages = spark.createDataFrame(rows + chain, "message_id string, sent int, author string, text string")
    found = {(r.message_id, r.sent): (r.conversation_id, r.depth) for r in rebuild_conversations(messages).collect()}
    assert found == {("a", 1): ("a", 0), ("b", 2): ("a", 1), ("c", 3): ("a", 2), ("a", 4): ("a", 0)} | {
        (f"m{i}", 10 + i): ("m0", i) for i in range(20)
    }


def test_letter_counts_bound_edits(spark):
    draw = random.Random(5)
    lines = ["".join(draw.choices("abcé ,.z", k=30)) for _ in range(60)]
    pairs = spark.createDataFrame([(x, edited(draw, x, 2)) for x in lines], "a string, b string")
    changed = F.bit_count(letter_counts(F.col("a")).bitwiseXOR(letter_counts(F.col("b"))))
    assert pairs.where(changed > 4).isEmpty()


def test_conversations_with_equal_messages(spark):
    # These messages are made up for the test.
    rows, parents = [], {}
    for c in range(4):
        said = [f"Question {c}: why is number {c} late?", "Thank you for writing to us. We will look into it.", f"Any news on {c}?", "Not yet."]
        for k, text in enumerate(said):
            quotes = "".join(f"> {x}\n" for x in said[k - 1].split(". ")) if k else ""
            deeper = f"> Somebody wrote:\n>> {said[k - 2]}\n" if k > 1 else ""
            rows.append((f"{c}-{k}", 10 * k + c, "x", f"{text}\n{'Ann wrote:' if k else ''}\n{quotes}{deeper}"))
            parents[f"{c}-{k}"] = f"{c}-{k - 1}" if k else None
    found = rebuild_conversations(spark.createDataFrame(rows, "message_id string, sent int, author string, text string")).collect()
    assert {r.message_id: r.parent_id for r in found} == parents
    assert all(r.conversation_id == r.message_id[0] + "-0" for r in found)


def test_conversations_that_open_alike(spark):
    """Replies follow the latest equal message before them, also when its repeats are spread over tasks."""
    # These messages are made up for the test.
    draw = random.Random(8)
    rows, parents, openings = [("early", 0, "x", "> Is anybody there?\nNobody wrote this yet.")], {"early": None}, {}
    for sent in range(1, 300):
        words = draw.choice(["Is anybody there?", "Good morning!", "Where is my order?"])
        if words not in openings or draw.random() < 0.5:
            openings[words] = f"m{sent}"
            rows.append((f"m{sent}", sent, "x", words))
            parents[f"m{sent}"] = None
        else:
            rows.append((f"m{sent}", sent, "y", f"> {words}\nAnswer {sent}"))
            parents[f"m{sent}"] = openings[words]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = rebuild_conversations(spark.createDataFrame(rows, "message_id string, sent int, author string, text string")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r.message_id: r.parent_id for r in found} == parents
    assert all(r.conversation_id == (r.parent_id or r.message_id) for r in found)
