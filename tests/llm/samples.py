"""Synthetic texts and tables, including edge-case rows that every operator must handle."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string"
# Crafted for the tests: two words whose fingerprints collide under hash key 0.
COLLIDING_WORDS = ("bkfpnil", "97vf{#^:")
SYLLABLES = "ba do fen gri hu ka lor mi nes pa qui ro sul ta ve wom".split()


def prose(words, seed, syllables=SYLLABLES):
    """Generate random sentences, one per line. Different seeds produce texts with almost no overlap."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + 17]).capitalize() + "."
        for start in range(0, words, 17)
    )


def make_near_duplicate(text, num_edits, seed):
    """Return a near-duplicate of the text with `num_edits` random words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


EDGE_CASE_DOCUMENTS = [
    (1001, None),
    (1002, ""),
    (1003, " \t\r\n\x0b\x0c "),
    (1004, "one"),
    (1005, "x" * 30_000),
    (
        1006,
        "naïve\u00a0café ΟΔΟΣ İstanbul 漢字かな 🙂 \x00 e\u0301 ▁mark\r\nline\r\nline\r\n\nline\n",
    ),
    (1007, "again " * 300),
    (-5, prose(70, "negative")),
    (1008, prose(90, "twice")),
    (1008, prose(90, "twice")),
    (1009, prose(80, "first text of one id")),
    (1009, prose(80, "second text of one id")),
    (None, prose(90, "twice")),
    (None, None),
]
LONG_DOCUMENT = (1010, prose(200_000, "long"))


def with_clashing_columns(df, *names):
    """Add columns that collide with an operator's output and temporary columns, plus one whose name needs quoting."""
    return df.selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in (*names, "found", "version", "a.b"))
    )
