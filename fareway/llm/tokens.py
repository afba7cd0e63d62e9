"""Token ids of whole texts, each distinct word encoded once per task.

A byte-level vocabulary splits a text before every single space and around
every single line end, so ids of words found between them can be joined
without changing the result.  Texts with any other run of white space at such
a border are encoded whole.
"""

from __future__ import annotations

import os

from fareway.llm.shipping import ship_by_value

CACHED_WORDS = 600_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` or else in $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(definition: str):
    """A tokenizer from the text of its JSON file, bound to the calling thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


# The vocabulary writes printable bytes as themselves and numbers the others from 256.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SIGNS = {b: chr(256 + n) for n, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
# Up to here, all versions of Unicode in use agree on what a letter is.
LAST_LETTER = "\u052f"


def id_encoder(tokenizer):
    """A function from text to token ids that merges single words directly.

    A word of letters, alone or after one space, is never split before
    merging; every other text takes the tokenizer's full path.
    """
    merge = tokenizer.model.tokenize

    def ids(text):
        word = text[1:] if text[0] == " " else text
        if word.isalpha() and (word.isascii() or max(word) <= LAST_LETTER):
            if word.isascii():
                signs = word if word is text else BYTE_SIGNS[32] + word
            else:
                signs = text.encode().decode("latin-1").translate(BYTE_SIGNS)
            return [token.id for token in merge(signs)]
        return tokenizer.encode(text, add_special_tokens=False).ids

    return ids


class WordCache(dict):
    """Value of each word with what stands before it, made when first asked for."""

    def __init__(self, before, value_of, join):
        super().__init__()
        self.before = before
        self.value_of = value_of
        self.join = join
        self.marks = {mark: value_of(mark) for mark in ",."}

    def __missing__(self, word):
        # A word must be set off by exactly one space or line end.
        if not word or word[0].isspace() or word[-1].isspace():
            raise LookupError("white space at a border")
        if len(self) >= CACHED_WORDS:
            self.clear()
        if word[-1] in self.marks and word[-2:-1].isalpha():  # the mark after a letter is encoded by itself
            value = self.join((self[word[:-1]], self.marks[word[-1]]))
        else:
            value = self.value_of(self.before + word)
        self[word] = value
        return value


class TextEncoder:
    """Combine word values over a text: ``value_of`` encodes, ``join`` concatenates or adds."""

    def __init__(self, value_of, join):
        self.value_of = value_of
        self.join = join
        self.line_end = value_of("\n")
        self.first = WordCache("", value_of, join)
        self.later = WordCache(" ", value_of, join)

    def __call__(self, text):
        if not text:
            return self.join(())
        parts = []
        try:
            for line in text.split("\n"):
                head, *tail = line.split(" ")
                parts.append(self.first[head])
                parts.extend(map(self.later.__getitem__, tail))
                parts.append(self.line_end)
        except LookupError:
            return self.value_of(text)
        parts.pop()
        return self.join(parts)


ship_by_value(__name__)
