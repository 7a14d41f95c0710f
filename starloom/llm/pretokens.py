"""Tokenizing by distinct pre-token.

Tokenizers never merge across certain spaces, so a text's tokens are those of
its space-separated pre-tokens, one after the other. Natural text repeats its
pre-tokens; each worker encodes every distinct one once and looks up the rest.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Hashable, Iterator

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

#: Distinct pre-tokens a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
#: Characters of a text that are split at once.
PORTION = 1 << 20

_CUT = re.compile(r"(?<=\S) (?=\S)")


def portions(text: str, size: int = PORTION) -> Iterator[str]:
    """Cut a long text at spaces between two visible characters; joined by spaces, the parts give the text."""
    start = 0
    while len(text) - start > size and (cut := _CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:]


class _Codes(dict):
    """Numbers keys in the order they first appear and lists the new ones."""

    def __init__(self):
        super().__init__()
        self.new: list[Hashable] = []

    def __missing__(self, key: Hashable) -> int:
        self[key] = code = len(self)
        self.new.append(key)
        return code


def codes_for(codes: _Codes, units: list[Hashable]) -> np.ndarray:
    return np.fromiter(map(codes.__getitem__, units), np.int64, len(units))


class PieceCounts:
    """Token counts of whole texts for a sentencepiece model whose pieces never continue past a word.

    A space belongs to the pre-token after it, and the model puts one before
    the text. Runs of spaces stay with the word that follows them.
    """

    _RUNS = re.compile(r" *[^ ]+| +$")

    def __init__(self, model_file: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self._forget()

    def _forget(self) -> None:
        self._codes = _Codes()
        self._counts = np.ones(codes_for(self._codes, [""]).size, np.int64)  # a lone space is one piece
        self._codes.new.clear()

    def _pretokens(self, text: str) -> list[str]:
        text = text.replace("▁", " ")  # the model writes spaces as this character
        if "  " in text or text.startswith(" ") or text.endswith(" "):
            return [run[1:] for run in self._RUNS.findall(" " + text)]
        return text.split(" ")

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        total = 0
        for part in portions(text):
            if len(self._codes) > REMEMBERED:
                self._forget()
            codes = codes_for(self._codes, self._pretokens(part))
            if self._codes.new:
                added = self._model.encode(self._codes.new, num_threads=1)
                self._counts = _extended(self._counts, len(self._codes) - len(added), [len(ids) for ids in added])
                self._codes.new.clear()
            total += int(self._counts[codes].sum())
        return total


def _extended(array: np.ndarray, used: int, values: list[int] | np.ndarray) -> np.ndarray:
    """``array`` with ``values`` from position ``used`` on, grown by doubling."""
    need = used + len(values)
    if need > len(array):
        array = np.concatenate([array[:used], np.zeros(max(need, 2 * len(array)) - used, array.dtype)])
    array[used:need] = values
    return array


class ByteLevelIds:
    """Token ids of whole texts for a byte-level BPE tokenizer file.

    Its pattern starts a new pre-token at every space before a visible
    character. Only where white space stands on both sides of a space, or the
    text names a special token, does the split depend on more than one
    pre-token; such texts are encoded as they are.
    """

    _ODD = re.compile(r" (?<=\s )(?=\s|\Z)")
    #: A Latin word with the marks after it, and perhaps another one on the next line: each group is one pre-token.
    _LATIN = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ɏ]+)([.,:;!?%$&*#]+)?(?:(\n)([A-Za-zÀ-ÖØ-öø-ɏ]+)([.,:;!?%$&*#]+)?)?")
    #: The tokenizer writes a byte as the character of that number if it is visible, else as one from 256 on.
    _HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    _BYTES = str.maketrans({b: 256 + k for k, b in enumerate(_HIDDEN)})

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._marks: dict[str, list[int]] = {}
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self._codes = _Codes()
        self._starts, self._sizes = np.zeros(1024, np.int64), np.zeros(1024, np.int64)
        self._pool, self._pooled = np.zeros(4096, np.int32), 0

    def _learn(self) -> None:
        found = [self._pretoken_ids(key[0] if isinstance(key, tuple) else " " + key) for key in self._codes.new]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        known = len(self._codes) - len(found)
        self._starts = _extended(self._starts, known, self._pooled + np.cumsum(sizes) - sizes)
        self._sizes = _extended(self._sizes, known, sizes)
        self._pool = _extended(self._pool, self._pooled, np.fromiter((i for ids in found for i in ids), np.int32))
        self._pooled += int(sizes.sum())
        self._codes.new.clear()

    def _pretoken_ids(self, text: str) -> list[int]:
        """Ids of a short text; Latin words are merged directly, without matching the tokenizer's own pattern."""
        if words := self._LATIN.fullmatch(text):
            return [i for part in words.groups() if part for i in self._merge(part)]
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _merge(self, pretoken: str) -> list[int]:
        if pretoken in self._marks:
            return self._marks[pretoken]
        if pretoken.isalpha() and pretoken.isascii():
            visible = pretoken
        elif pretoken[1:].isascii() and pretoken[0] == " ":
            visible = chr(self._BYTES[32]) + pretoken[1:]
        else:
            visible = pretoken.encode().decode("latin-1").translate(self._BYTES)
        ids = [token.id for token in self._tokenizer.model.tokenize(visible)]
        if len(pretoken) == 1:
            self._marks[pretoken] = ids
        return ids

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32)

    def ids(self, text: str | None) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        found = []
        for k, part in enumerate(portions(text)):
            if self._ODD.search(part) or any(token in part for token in self._special):
                found.append(self._encode(" " + part if k else part))
                continue
            if len(self._codes) > REMEMBERED:
                self._forget()
            units: list[Hashable] = part.split(" ")
            if not k:
                units[0] = (units[0],)
            codes = codes_for(self._codes, units)
            if self._codes.new:
                self._learn()
            sizes = self._sizes[codes]
            ends = np.cumsum(sizes)
            found.append(self._pool[np.repeat(self._starts[codes] - ends + sizes, sizes) + np.arange(ends[-1])])
        return np.concatenate(found)


@functools.lru_cache(maxsize=2)
def piece_counts(model_file: str) -> PieceCounts:
    """The worker's own counter for ``model_file``, kept from task to task."""
    return PieceCounts(model_file)


@functools.lru_cache(maxsize=2)
def byte_level_ids(tokenizer_file: str) -> ByteLevelIds:
    """The worker's own encoder for ``tokenizer_file``, kept from task to task."""
    return ByteLevelIds(tokenizer_file)
