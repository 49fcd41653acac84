"""Token ids of whole texts from a tokenizer file of the ``tokenizers`` library.

The library spends most of its time on words it has met before. A text is therefore cut into the
words that its tokenizer treats independently, and the ids of each are remembered in the Python
worker. Where only the library can tell what a word is, it encodes the text itself, in pieces cut
before a space that follows a non-space. Joining the ids gives exactly the ids of the whole text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from itertools import groupby, islice

import regex

from shardpress.llm.workers import kept

#: The split patterns of the two tokenizer files, as the files state them.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD_END_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

CACHE_ENTRIES = 1_000_000
SPACE_RUN = re.compile(r"\s\s")
#: Beyond these characters, what is a letter depends on the Unicode version a library was built with.
UNSETTLED = re.compile("[^\\0-\u052f\u2000-\u206f]")
#: Of all others, a normalizer that composes characters and folds case changes the case alone.
COMPOSABLE = re.compile("[^\\0-\u02ff\u2010-\u2027\u2030-\u205e]")
#: White space before a word, and the word. Python calls four control characters white space
#: that the tokenizers do not.
SPACED_WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")


def pieces(text: str) -> list[str]:
    """``text`` in pieces that tokenizers treat independently: words with the space before them."""
    if SPACE_RUN.search(text):
        return SPACED_WORD.findall(text)
    first, *rest = text.split(" ")
    return [first, *map(" ".__add__, rest)]


def tokenizer_path(folder: str | None, name: str) -> str:
    """The tokenizer file's path; without a folder, the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """The letter by which a byte-level model knows each byte, as the library itself maps them."""
    from tokenizers import pre_tokenizers

    level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    every_byte = "".join(map(chr, [*range(0x800), *range(0x800, 0xD800, 0x400), *range(0xE000, 0x110000, 0x8000)]))
    return dict(zip(every_byte.encode(), level.pre_tokenize_str(every_byte)[0][0]))


def plain_split(split: str) -> re.Pattern:
    """A split pattern for Python's own ``re``, which is faster than ``regex`` but has no classes such
    as ``\\p{L}``. It finds the same in characters of up to 16 bits."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    split = re.sub(r"(\[[^]]*\])|(\\p\{\w\}|\\s)", lambda found: found[1] or f"[{found[2]}]", split)
    split = split.replace(r"\S", r"[^\s]")
    for name in (r"\p{L}", r"\p{N}", r"\s"):
        runs = regex.findall(f"{name}+", every)
        split = split.replace(name, "".join(f"\\u{ord(run[0]):04x}-\\u{ord(run[-1]):04x}" for run in runs))
    return re.compile(split)


def _remembered(memory: dict[str, bytes], keys: list[str], compute: Callable[[str], bytes]) -> bytes:
    """The joined ids of all ``keys``. New ones are computed and stay in ``memory``, a plain dictionary
    of strings and bytes, because Python's garbage collector leaves such a one alone. A full memory
    forgets its older half."""
    try:
        return b"".join(map(memory.__getitem__, keys))
    except KeyError:
        for key in set(keys).difference(memory):
            memory[key] = compute(key)
    encoded = b"".join(map(memory.__getitem__, keys))
    if len(memory) > CACHE_ENTRIES:
        for key in list(islice(memory, len(memory) // 2)):
            del memory[key]
    return encoded


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering the words it has met."""

    def __init__(self, path: str, split: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        self._library = tokenizer
        self._normalizer = tokenizer.normalizer
        self._tokenize = tokenizer.model.tokenize
        self._letters = _byte_letters()
        self._split = plain_split(split)
        self._words: dict[str, bytes] = {}
        self._pieces: dict[str, bytes] = {}  # those that the library encodes itself

    def _word_ids(self, word: str) -> bytes:
        if word.isascii() and word.isprintable():  # of these, only the space has another letter
            letters = word.replace(" ", self._letters[32])
        else:
            letters = word.encode().decode("latin-1").translate(self._letters)
        return array("I", [token.id for token in self._tokenize(letters)]).tobytes()

    def _piece_ids(self, piece: str) -> bytes:
        return array("I", self._library.encode(piece, add_special_tokens=False).ids).tobytes()

    def _settled_ids(self, text: str) -> bytes:
        if self._normalizer is not None:  # the split drops white space, whatever it became
            composable = not text.isascii() and COMPOSABLE.search(text)
            text = self._normalizer.normalize_str(text) if composable else text.lower()
        return _remembered(self._words, self._split.findall(text), self._word_ids)

    def encode(self, text: str) -> bytes:
        """The ids of one whole text."""
        if text.isascii() or not UNSETTLED.search(text):
            return self._settled_ids(text)
        runs = groupby(pieces(text), lambda piece: UNSETTLED.search(piece) is not None)
        return b"".join([_remembered(self._pieces, list(run), self._piece_ids) if unsettled
                         else self._settled_ids("".join(run)) for unsettled, run in runs])


def piece_encoder(path: str, split: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return kept(PieceEncoder, path, split)
