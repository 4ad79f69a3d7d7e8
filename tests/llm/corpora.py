"""Small synthetic corpora for tests."""

import random
import re
from itertools import combinations

from tests.helpers import frame

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    id version row start end size cut spans removed hits digest words found number offset score
    kept step host path rule verdict label lot ids length piece
""".split()


def generate_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "ren", "ta", "su", "vo", "en", "di", "bar"),
):
    """Generate random words. Texts from different seeds share no long word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edited(text, seed, num_edits):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(spark, rows, schema=DOCS_SCHEMA):
    """Build a DataFrame from ``rows``, adding ``CONFLICTING_COLUMNS`` to expose name collisions."""
    df = frame(spark, list(rows), schema).coalesce(3)
    extra_columns = [
        f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns)


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def find_connected_components(nodes, edges):
    """Map each node to its component by propagating the minimum label until convergence."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            changed |= labels[a] != labels[b]
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_duplicate_groups(texts, threshold_percent):
    """Map each key in ``texts`` to the smallest key in its near-duplicate group, comparing all pairs."""
    sets = {key: shingles(text) for key, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_percent * len(sets[a] | sets[b])
    ]
    return find_connected_components(sets, edges)


def has_python_operator(plan):
    return re.search("Python|Pandas|Arrow", plan) is not None
