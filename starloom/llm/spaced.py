"""Texts cut at the spaces that no token spans, so that a tokenizer need encode each different part only once."""

from __future__ import annotations

import re

BORDER = re.compile(r"(?<=\S) (?=\S)")
SEVERAL = re.compile(r"\s\s")


def spaced_parts(text: str) -> list[str]:
    """The parts of a text between single spaces; longer white space stays inside a part.

    Joined by spaces, the parts are the text again. An empty text has one empty part.
    """
    if text[:1] == " " or text[-1:] == " " or SEVERAL.search(text):
        return BORDER.split(text)
    return text.split(" ")
