"""SQL expressions on text, for the operators that run no Python."""

from __future__ import annotations

import string


def ascii_lower(text: str) -> str:
    """Lower-case A-Z alone. `text` is evaluated more than once.

    `lower` is far faster than `translate`, and does the same to a text that is all ASCII.
    """
    translated = (
        f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"IF(octet_length({text}) = length({text}), lower({text}), {translated})"
