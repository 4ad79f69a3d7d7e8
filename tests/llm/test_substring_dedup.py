import random
from collections import Counter, defaultdict

import pytest

from platewatch.llm.passages import find_repeated_passages
from platewatch.llm.scratch import scratch_tables
from platewatch.llm.substring_dedup import remove_duplicate_spans
from platewatch.llm.texts import select_keyed_texts, join_findings
from platewatch.operators.execution import materialize
from tests.helpers import LARGE_DATA_CONF, get_executed_plan, collect_rows, settings
from tests.llm.corpora import documents, generate_text

PARAGRAPH = generate_text("paragraph", 120)
PASSAGE = generate_text("passage", 50)
LONG = generate_text("long", 200_000)
PASSAGE_WORDS = PASSAGE.split()
REPEATED_TEXT = generate_text("twice", 60)
VERSE = generate_text("verse", 120)
ENOUGH = generate_text("enough", 50)
TOO_FEW = generate_text("too few", 49)
ABOVE = generate_text("above", 50)
BELOW = generate_text("below", 50)
# Padding so that paragraphs sharing a passage are not near-duplicates of each other.
A, B, C, D = (generate_text(seed, 30) for seed in "abcd")


def replace_words(*positions, text=PARAGRAPH):
    # Apply synthetic edits at the given word positions.
    words = enumerate(text.split())
    return " ".join("changed" if pos in positions else word for pos, word in words)


def wrap_text(text, width, separator="\n"):
    words = text.split()
    return separator.join(
        " ".join(words[i : i + width]) for i in range(0, len(words), width)
    )


# Each case: (doc_id, input text, expected text). An Ellipsis means the text is unchanged.
CASES = {
    "first paragraph": (1, f"Title\n{PARAGRAPH}\n", ...),
    "first passage": (2, f"{A} before {PASSAGE} after", ...),
    "exact copy": (3, f"Title\n{PARAGRAPH}\n", ""),
    "edited paragraph without a long common run": (
        4,
        f"é\n{replace_words(40, 80)}\nz",
        "é\nz",
    ),
    "paragraph edited beyond the threshold": (
        5,
        replace_words(10, 30, 50, 70, 90, 110),
        ...,
    ),
    "passage inside a paragraph": (
        6,
        f"{B} é {PASSAGE.upper()}\n\nend",
        f"{B} é\n\nend",
    ),
    "passage over short lines": (7, "x " + "\n".join(PASSAGE_WORDS) + " y", "x y"),
    "passage one word short": (8, " ".join([C, "x", *PASSAGE_WORDS[1:], "z"]), ...),
    "passage at the end of a very long text": (9, f"{LONG} {PASSAGE}", LONG),
    "paragraph twice in one text": (
        10,
        f"{REPEATED_TEXT}\nmiddle\n{REPEATED_TEXT}",
        f"{REPEATED_TEXT}\nmiddle",
    ),
    "null text": (11, None, ...),
    "blank text": (12, " \n", ...),
    "null id": (None, PARAGRAPH, ...),
    "first short lines": (30, wrap_text(VERSE, 12), ...),
    "edited short lines": (
        31,
        wrap_text(replace_words(40, 80, text=VERSE), 49, "\n\n"),
        "",
    ),
    "edited short lines between long ones": (
        32,
        f"{ABOVE}\n{wrap_text(replace_words(35, 75, text=VERSE), 7)}\n{BELOW}",
        f"{ABOVE}\n{BELOW}",
    ),
    "edited short lines joined into one": (33, replace_words(38, 78, text=VERSE), ""),
    "edited paragraph broken into short lines": (
        34,
        wrap_text(replace_words(35, 75), 10),
        "",
    ),
    "first short lines that just suffice": (35, wrap_text(ENOUGH, 10), ...),
    "edited short lines that just suffice": (
        36,
        wrap_text(replace_words(0, text=ENOUGH), 10),
        "",
    ),
    "first short lines one word short": (37, wrap_text(TOO_FEW, 10), ...),
    "edited short lines one word short": (
        38,
        wrap_text(replace_words(0, text=TOO_FEW), 10),
        ...,
    ),
}
DUPLICATE_ID_ROWS = [
    *[(20, f"{D} a {PASSAGE} b")] * 2,
    (20, generate_text(20, 90)),
    (20, None),
]


@pytest.fixture(scope="module")
def results(spark):
    rows = [case[:2] for case in CASES.values()] + DUPLICATE_ID_ROWS
    rows_by_id = defaultdict(list)
    with settings(spark, LARGE_DATA_CONF):
        for row in remove_duplicate_spans(documents(spark, rows)).collect():
            rows_by_id[row.doc_id].append(row)
    return rows_by_id


@pytest.mark.parametrize("case", CASES)
def test_removes_only_duplicate_spans(results, case):
    doc_id, text, expected = CASES[case]
    [row] = results[doc_id]
    assert row.text == (text if expected is ... else expected)
    removed = {pos for span in row.removed for pos in range(span.start, span.end)}
    remaining_words = [
        word for pos, word in enumerate((text or "").split()) if pos not in removed
    ]
    assert remaining_words == (row.text or "").split() and row.n_removed_words == len(
        removed
    )


def test_rows_sharing_an_id_are_deduplicated_by_their_own_text(results):
    assert Counter(row.text for row in results[20]) == {
        f"{D} a b": 2,
        generate_text(20, 90): 1,
        None: 1,
    }


def test_join_findings_shuffles_each_side_once_without_broadcast(spark):
    texts = select_keyed_texts(documents(spark, [(1, "a"), (1, "b"), (2, "a")]))
    with settings(spark, LARGE_DATA_CONF):
        joined = join_findings(
            texts, materialize(texts.filter("text = 'b'").drop("text"))
        )
        assert get_executed_plan(joined).count("Exchange") == 2
        assert collect_rows(joined, "doc_id", "text") == {(1, "b"): 1}


def test_winnowing_finds_all_repeated_ngrams(spark):
    rng, length = random.Random(1), 9
    texts = [rng.choices("abc", k=rng.randint(0, 150)) for _ in range(60)]
    seen, expected = set(), set()
    for doc_id, words in enumerate(texts):
        ngrams = {
            pos: tuple(words[pos : pos + length])
            for pos in range(len(words) - length + 1)
        }
        expected |= {
            (doc_id, pos + i)
            for pos in ngrams
            if ngrams[pos] in seen
            for i in range(length)
        }
        seen.update(ngrams.values())
    docs = documents(spark, enumerate(map(" ".join, texts)))
    with scratch_tables(spark, "test") as save:
        spans = find_repeated_passages(select_keyed_texts(docs), length, save).collect()
    assert (
        {(s.doc_id, pos) for s in spans for pos in range(s.start, s.end)}
        == expected
        != set()
    )
