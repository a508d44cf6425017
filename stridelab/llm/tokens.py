"""Token ids of whole texts, by a tokenizer file of the tokenizers library."""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core

#: Pieces of text kept with their ids by each Python worker.
CACHED_PIECES = 600_000
_PIECES = re.compile(r"[ \n]*\S+|[ \n]+")
_ENDS = frozenset(".,;:!?")


@lru_cache(maxsize=10_000)
def _plain(character: str) -> bool:
    """A letter or digit that stays one when it is normalised."""
    return character.isalnum() and len(unicodedata.normalize("NFC", character).lower()) == 1


class Encoder:
    """Encodes texts piece by piece, and each distinct piece only once.

    Byte-pair encoding never merges across the start of white space, so a
    text's ids are those of its pieces, one after the other.  Texts with
    other white space than blanks and line ends go to the tokenizer whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.known: dict[str, bytes] = {}
        (unit,) = self._units(" Ab")
        self.lower, self.mark = unit.endswith("ab"), unit[:-2]

    def _units(self, text: str) -> list[str]:
        """What the model sees of a text: its words, after normalisation."""
        normalizer = self.tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [unit for unit, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of words of a blank and letters, each of which is one unit.
        The units of plain Latin letters differ by case and mark alone."""
        plain = [w for w in words if w.isascii()]
        others = [w for w in words if not w.isascii()]
        units = self._units("".join(others))
        if len(units) != len(others):
            return self._ids(words)
        made = dict(zip(others, units)) | {w: self.mark + (w[1:].lower() if self.lower else w[1:]) for w in plain}
        tokenize = self.tokenizer.model.tokenize
        return [b"".join([t.id.to_bytes(4, "little") for t in tokenize(made[w])]) for w in words]

    @staticmethod
    def _atoms(piece: str) -> list[str]:
        """The piece cut at line ends and before one final stop, which are
        tokens of their own wherever a letter or digit is next to them."""
        if "\n" in piece:
            before, _, after = piece.partition("\n")
            if after[:1].isalnum() and (not before or not before[-1].isspace()):
                return [*(Encoder._atoms(before) if before else []), "\n", *Encoder._atoms(after)]
            return [piece]
        if piece[-1] in _ENDS and _plain(piece[-2:-1]):
            return [piece[:-1], piece[-1]]
        return [piece]

    def _learn(self, pieces: set[str]) -> None:
        known = self.known
        if len(known) > CACHED_PIECES:
            known.clear()
        made = {p: self._atoms(p) for p in pieces if p not in known}
        atoms = {a for x in made.values() for a in x if a not in known}
        words = [a for a in atoms if a[0] == " " and a[1:].isalpha()]
        others = list(atoms.difference(words))
        known.update(zip(words, self._word_ids(words)))
        known.update(zip(others, self._ids(others)))
        for piece, parts in made.items():
            if len(parts) > 1:
                known[piece] = b"".join([known[a] for a in parts])

    @staticmethod
    def _pieces(text: str) -> list[str] | None:
        if not text.replace("\n", " ").isprintable():
            return None
        if text.strip() != text or any(x in text for x in ("  ", " \n", "\n ", "\n\n")):
            return _PIECES.findall(text)
        return text.replace(" ", "\0 ").split("\0") if text else []

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null
        text has none."""
        texts = [t or "" for t in texts]
        split = [self._pieces(t) for t in texts]
        get = self.known.get
        found = [list(map(get, parts or [])) for parts in split]
        open_ = [i for i, ids in enumerate(found) if None in ids]
        self._learn({p for i in open_ for p, ids in zip(split[i], found[i]) if ids is None})
        for i, (text, parts) in enumerate(zip(texts, split)):
            if parts is None:
                yield self._ids([text])[0]
            else:
                yield b"".join([get(p) if ids is None else ids for p, ids in zip(parts, found[i])]
                               if None in found[i] else found[i])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    return Encoder(path)
