"""Token ids of a word-wise BPE tokenizer, looked up word by word.

The tokenizer drops white space, so no token reaches across it and a text's
ids are those of its words in a row. Punctuation after a word is split from it
as well. Words recur, so most of a text is answered from a table and only new
words go through the library.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache
from string import punctuation

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loadwright.llm.words import TokenTable, ids_of_lists


#: Letters below this one are single characters in every normal form, and UTF-8 gives them one or two bytes.
LATIN_END = "\u0250"


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary of a byte-level tokenizer."""
    printable = {b for b in range(256) if chr(b).isprintable() and b != 0x20}
    hidden = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    ``model`` is the JSON text of a byte-level BPE tokenizer that lower-cases,
    drops white space and splits letters from punctuation. Special tokens
    written out in a text get their own ids.
    """

    def __init__(self, model: str):
        self.library = Tokenizer.from_str(model)
        marks = [re.escape(token["content"]) for token in json.loads(model).get("added_tokens", [])]
        self.marked = re.compile("|".join(marks) or "(?!)").search
        self.characters = byte_characters()
        self.known = TokenTable(self._ids, 600_000)

    def _ids(self, text: str) -> bytes:
        if text.isalpha() and text.islower() and max(text) < LATIN_END:  # one run of letters: only the merges are left to do
            plain = text if text.isascii() else text.encode().decode("latin-1").translate(self.characters)
            return array("I", [token.id for token in self.library.model.tokenize(plain)]).tobytes()
        return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()

    def word(self, word: str) -> bytes:
        """Ids of a word without white space, as 32-bit numbers."""
        core = word.rstrip(punctuation)
        lower = core.lower()
        if not lower.isalpha() or max(lower) >= LATIN_END or self.marked(word):
            return self.known[word]
        return self.known[lower] + self.known[word[len(core):]] if len(core) < len(word) else self.known[lower]

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """The ids of every text; none for NULL or an empty one. Each different word of the texts is looked up once."""
        words = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        return ids_of_lists(words, self.word)


@lru_cache(maxsize=2)
def load_encoder(model: str) -> WordEncoder:
    """One encoder per process; its tables serve all tasks that run there."""
    return WordEncoder(model)
