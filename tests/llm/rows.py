"""Small made-up documents with the oddities that corpora hold."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, size int, `a.b` string"


def invented_documents(n: int = 120, seed: int = 5) -> list[tuple]:
    """Made-up word salad with copies, near copies, shared passages, nulls, blanks and one long text."""
    draw = random.Random(seed)
    words = [*["the", "of", "and", "to"] * 40, *("".join(draw.choice("abcdeghilmnorst") for _ in range(draw.randint(2, 9))) for _ in range(400))]

    def text(size: int) -> str:
        return " ".join(draw.choice(words) + draw.choice(["", "", "", ".", ",", "\n"]) for _ in range(size))

    passage, base = text(90), text(150)
    texts: list[str | None] = [None, "", " \n\t ", "Zebra", "a" * 1500, "é日本 Ünï 🙂 ", text(4000)]
    while len(texts) < n:
        kind = draw.randrange(6)
        if kind == 0:
            texts.append(base)
        elif kind == 1:
            changed = base.split(" ")
            changed[draw.randrange(len(changed))] = "changed"
            texts.append(" ".join(changed))
        elif kind == 2:
            texts.append(text(20) + passage + text(20))
        else:
            texts.append(text(draw.randint(1, 200)))
    return [
        (i, t, draw.choice(["en", "fr", None]), draw.choice(["x", "y", "z", None]), None if t is None else len(t), "clash", i, "dot")
        for i, t in enumerate(texts)
    ]
