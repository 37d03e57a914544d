"""Texts made up for the tests of the corpus operators."""

from __future__ import annotations

import random

ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "é" * 5, "the the the the the the", "one\x00two\x0bthree", "  padded \t words\r\n",
    "  wide spaces \U0001f600 ok", "same line\nsame line\n\nsame line", "x" * 5000,
    "a b c d e f g h i j k l m n o p\n" * 30,
]


def invented_texts(n: int, seed: int = 0, words: int = 120) -> list[str]:
    """Prose of made-up words, every text different."""
    random_ = random.Random(seed)
    syllables = ["ba", "ke", "lio", "mun", "tre", "sa", "vor", "éna", "shi", "po"]
    vocabulary = ["".join(random_.choices(syllables, k=random_.randint(1, 4))) for _ in range(3000)]
    return [
        " ".join(random_.choices(vocabulary, k=random_.randint(words // 2, words))) + random_.choice([".", "\n", ""])
        for _ in range(n)
    ]
