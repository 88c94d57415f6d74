"""Brute-force reference for spelling variants: try every single-character edit of every word."""

import re


def extract_words(text: str | None) -> list[str]:
    words = re.findall("[A-Za-zÀ-ÿ]+", text or "")
    return [re.sub("[A-Z]", lambda match: match[0].lower(), word) for word in words]


def reference_spelling_groups(counts: dict[str, int]) -> list[tuple]:
    """Return (word, form, root, n, n_near, form_n) for every word."""
    alphabet = ["", *set("".join(counts))]
    neighbors = {}
    forms = {}
    for word, n in counts.items():
        splits = [
            (word[:i], word[i + n_deleted :])
            for i in range(len(word) + 1)
            for n_deleted in (0, 1)
        ]
        edits = {
            prefix + letter + suffix for prefix, suffix in splits for letter in alphabet
        }
        neighbors[word] = sorted(edit for edit in edits - {word} if edit in counts)
        most_frequent = max(neighbors[word], key=counts.get, default=None)
        forms[word] = (
            most_frequent if most_frequent and counts[most_frequent] >= 10 * n else None
        )

    def find_root(word: str) -> str:
        return find_root(forms[word]) if forms[word] else word

    return [
        (
            word,
            forms[word],
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(forms[word]),
        )
        for word, n in counts.items()
    ]
