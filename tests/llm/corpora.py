"""Synthetic test documents in artificial languages."""

import random

DOCUMENT_SCHEMA = "doc_id bigint, text string"
LABEL_SCHEMA = "doc_id bigint, label int"

SYLLABLES = {
    "aa": "ka lo mi su te ra no vi".split(),
    "bb": "sch ung ei ber ach keit zu pf".split(),
    "cc": "жа ло ми ст ый ко ре щё".split(),
}

# Nulls, blanks, all kinds of whitespace, a duplicate row, a duplicate ID and a very long word.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\v\f"),
    (9004, "\n  Mixed\u00a0case\twords ÉÀ 😀 \r\n"),
    (9005, "twice the same row"),
    (9005, "twice the same row"),
    (9006, "one text of a repeated id"),
    (9006, "another text of a repeated id"),
    (None, "a text without an id"),
    (-9007, "x" * 50_000),
]


def words(rng: random.Random, num_words: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def random_sentence(rng: random.Random, num_words: int, language: str = "aa") -> str:
    return " ".join(words(rng, num_words, language)).capitalize() + "."


def prose(rng: random.Random, lines: int, language: str = "aa") -> str:
    return "\n".join(
        random_sentence(rng, rng.randint(8, 30), language) for _ in range(lines)
    )
