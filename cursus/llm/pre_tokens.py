"""Split texts into pre-tokens at exactly the same boundaries as the tokenizer libraries.

The `regex` package adopts new Unicode versions sooner than those libraries. They treat newly added letters and
digits as symbols, so a model trained with them expects a token boundary next to those characters.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers

from cursus.llm.batches import iter_texts

ALPHANUMERIC_PATTERN = r"[\p{L}\p{N}]+"
PLACEHOLDER_SYMBOL = "\N{REPLACEMENT CHARACTER}"


class PreTokenizer:
    """Splits each text into the matches of a pattern. A null text produces an empty list."""

    def __init__(self, pattern: str):
        self.pattern = regex.compile(pattern)
        self.read_as_signs = f"[{PLACEHOLDER_SYMBOL}{newer_characters()}]"

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        normalised = pc.replace_substring_regex(
            texts, self.read_as_signs, PLACEHOLDER_SYMBOL
        )
        return pa.array(
            list(map(self._cut, iter_texts(texts), iter_texts(normalised))),
            pa.list_(pa.string()),
        )

    def _cut(self, text: str, normalised: str) -> list[str]:
        if text == normalised:
            return self.pattern.findall(text)
        return [
            text[match.start() : match.end()]
            for match in self.pattern.finditer(normalised)
        ]


@cache
def newer_characters() -> str:
    """Return the letters and digits recognised by `regex` but not by `tokenizers`, as ranges like `a-z`."""
    all_characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alphanumerics = "".join(regex.findall(ALPHANUMERIC_PATTERN, all_characters))
    unsupported = set(
        map(
            ord,
            normalizers.Replace(Regex(ALPHANUMERIC_PATTERN), "").normalize_str(
                alphanumerics
            ),
        )
    )
    starts, ends = (
        sorted(code for code in unsupported if code + step not in unsupported)
        for step in (-1, 1)
    )
    return "".join(f"{start:c}-{end:c}" for start, end in zip(starts, ends))
