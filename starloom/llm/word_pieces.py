"""How a tokenizer that drops white space cuts a word into the pieces its model encodes."""

from __future__ import annotations

import functools
import os
import re

from tokenizers import Tokenizer

# Unicode white space, as tokenizers' patterns understand \s.
SPACE = "\t-\r \x85\xa0  -     　"
WORDS = re.compile(f"[^{SPACE}]+")
# Characters at which str.split() cuts although they aren't white space here.
SPLIT_ONLY = "\x1c\x1d\x1e\x1f"


def words(text: str) -> list[str]:
    """The words of a text, as white space separates them."""
    return WORDS.findall(text) if any(map(text.__contains__, SPLIT_ONLY)) else text.split()


class WordPieces:
    """Pieces of a word in the model's symbols; the string of an added token gives its id."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self._cut = self.tokenizer.pre_tokenizer.pre_tokenize_str
        if [p for p, _ in self._cut("a b")] != ["a", "b"]:
            raise ValueError("only tokenizers that drop white space can be used word by word")
        added = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self._added = added
        self._added_pattern = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or "(?!)")
        # Letters are cut as one piece in lower case; their symbols needn't be asked for each time.
        self._letters = {ord(c): self._cut(c)[0][0] for c in map(chr, range(0x80, 0x250)) if c.islower()}
        # None of them combines with another, so words of them need no further normalising.
        self._simple = frozenset(map(chr, [*range(ord("a"), ord("z") + 1), *self._letters]))
        self._lower = self._normal("AÉ") == "aé"
        self._ending = functools.lru_cache(1000)(lambda ending: [p for p, _ in self._cut(ending)])

    def _normal(self, text: str) -> str:
        return self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text

    def letters(self, core: str) -> str | None:
        """The one piece of a word of plain letters; None for any other word."""
        low = core.lower() if self._lower else core
        if low.isascii():
            return low if low.isalpha() and low.islower() else None
        return low.translate(self._letters) if self._simple.issuperset(low) else None

    def __call__(self, word: str) -> list[str | int]:
        core = word.rstrip(".,")
        piece = self.letters(core)
        if piece is not None:
            return [piece, *self._ending(word[len(core):])] if core != word else [piece]
        pieces, at = [], 0
        for found in self._added_pattern.finditer(word):
            pieces += [p for p, _ in self._cut(self._normal(word[at:found.start()]))] if found.start() > at else []
            pieces.append(self._added[found.group()])
            at = found.end()
        return pieces + [p for p, _ in self._cut(self._normal(word[at:]))] if at < len(word) else pieces
