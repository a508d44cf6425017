"""How the tokens of two tokenizers line up, over a whole corpus.

A document's text is cut before words, where both tokenizers always begin a
new token, and each distinct piece is encoded and aligned once.  Counting how
many documents link a pair of token ids works like an external sort: blocks
of documents write their pairs in compressed sorted runs, dealt by the first
tokenizer's id, and a merge of the runs counts each pair.  Since all pairs of
an id come one after the other, its highest count is known as soon as they
have passed, and the counts go back to the blocks in the order in which their
pairs came.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from array import array
from functools import lru_cache
from itertools import accumulate, groupby, repeat
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelab.sources.storage import materialise

#: Bytes of text whose pairs are written together.
BLOCK = 12_000_000
#: Pieces of text that a Python worker keeps with their alignment.
KNOWN_PIECES = 200_000
#: Before a single blank or line end between characters that aren't white space.
_CUT = re.compile(r"(?<=[!-~\w])(?=[ \n][!-~\w])")
_RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
           "groups_sha256 string")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies:
    printable bytes stand for themselves, the others follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def pieces_of(text: str) -> list[str]:
    """A text that starts with a blank, cut before words."""
    if text.replace("\n", " ").isprintable() and not text.endswith((" ", "\n")) and \
            not any(x in text for x in ("  ", " \n", "\n ", "\n\n")):
        return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")[1:]
    return _CUT.split(text)


class Aligner:
    """Aligns a byte-level tokenizer (A) with a piece tokenizer (B)."""

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True  # their names in a text are ordinary text
        letters = _byte_letters()
        self.bytes_a = [bytes(map(letters.__getitem__, self.a.id_to_token(i))) for i in range(self.a.get_vocab_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in ((i, self.b.id_to_piece(i)) for i in range(self.b.vocab_size()))]
        self.known: dict[str, tuple[bytes, bytes, int] | None] = {}

    def _ids_a(self, pieces: list[str]) -> list[list[int]]:
        # A blank and plain letters are one unit, which the model takes as it is.
        plain = [p[0] == " " and p[1:].isascii() and p[1:].isalpha() for p in pieces]
        others = iter(self.a.encode_batch_fast([p for p, x in zip(pieces, plain) if not x], add_special_tokens=False))
        tokenize = self.a.model.tokenize
        return [[t.id for t in tokenize("Ġ" + p[1:])] if x else next(others).ids for p, x in zip(pieces, plain)]

    def _ids_b(self, pieces: list[str]) -> list[list[int]]:
        # The tokenizer adds a blank: the piece's own, or one before a line end.
        found = self.b.encode([p[1:] if p[0] == " " else p for p in pieces], num_threads=1)
        return [ids if p[0] == " " else ids[1:] for p, ids in zip(pieces, found)]

    def _align(self, piece: str, a: list[int], b: list[int]) -> tuple[bytes, bytes, int] | None:
        """Groups as text, links as pairs of ids, and the numbers of tokens
        and groups; None if the tokens don't make up the piece."""
        text = piece.encode()
        parts_a, parts_b = [self.bytes_a[i] for i in a], [self.bytes_b[i] for i in b]
        if b"".join(parts_a) != text or b"".join(parts_b) != text:
            return None
        ends_a, ends_b = list(accumulate(map(len, parts_a))), list(accumulate(map(len, parts_b)))
        links, groups, i, j, from_a, from_b = array("I"), [], 0, 0, 0, 0
        while i < len(a):
            links.append(a[i] << 16 | b[j])
            gap = ends_a[i] - ends_b[j]
            i, j = i + (gap <= 0), j + (gap >= 0)
            if gap == 0:
                groups.append(f"{','.join(map(str, a[from_a:i]))}|{','.join(map(str, b[from_b:j]))}")
                from_a, from_b = i, j
        return ";".join(groups).encode(), links.tobytes(), len(a) | len(b) << 40 | len(groups) << 80

    def align(self, texts: list[str]) -> list[tuple[bytes, np.ndarray, int] | None]:
        """Groups, links and numbers of each text; None: it has no tokens."""
        split = [pieces_of(" " + t) if t else [] for t in texts]
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        known = self.known
        new = list({p for pieces in split for p in pieces if p not in known})
        known.update(zip(new, map(self._align, new, self._ids_a(new), self._ids_b(new))))
        found = []
        for pieces in split:
            parts = list(map(known.__getitem__, pieces))
            if not parts or None in parts:
                found.append(None)
                continue
            groups, links, numbers = zip(*parts)
            found.append((b";".join(groups), np.frombuffer(b"".join(links), "u4"), sum(numbers)))
        return found


@lru_cache(maxsize=1)
def aligner(path_a: str, path_b: str) -> Aligner:
    """The worker's aligner for two tokenizer files."""
    return Aligner(path_a, path_b)


def _packed(*arrays: np.ndarray) -> bytes:
    """Whole numbers, compressed; each array as steps from value to value."""
    steps = [np.diff(x.astype("i8"), prepend=0) for x in arrays]
    return zstandard.compress(b"".join(s.view("u1").reshape(-1, 8).T.tobytes() for s in steps), 1)


def _unpacked(data: bytes, arrays: int) -> list[np.ndarray]:
    steps = np.frombuffer(zstandard.decompress(data), "u1").reshape(arrays, 8, -1)
    return [np.cumsum(np.ascontiguousarray(s.T).view("i8").ravel()) for s in steps]


def _block_rows(block: int, parts: int, docs: list[tuple], links: list[np.ndarray]):
    """A block's documents with their distinct pairs, and its runs of pairs:
    one for each part, with the number of documents of each pair."""
    each = [np.unique(x, return_counts=True) for x in links]
    size = np.array([len(pairs) for pairs, _ in each])
    pairs, at = np.unique(np.concatenate([p for p, _ in each]), return_inverse=True)
    part = (pairs >> np.uint32(16)) % np.uint32(parts)
    order = np.argsort(part, kind="stable")
    place = np.empty(len(order), "i8")
    place[order] = np.arange(len(order))
    at = place[at]
    holders, pairs, part = np.bincount(at, minlength=len(pairs)), pairs[order], part[order]
    table = pa.Table.from_pylist([dict(zip(("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"), d)) for d in docs],
                                 pa.schema([("doc_id", pa.int64()), *[(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")],
                                            ("groups_sha256", pa.string())]))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as out:
        out.write_table(table)
    yield -2, zstandard.compress(sink.getvalue(), 1)
    yield -1, _packed(size)
    yield 0, _packed(at, np.concatenate([n for _, n in each]))
    borders = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
    for start, stop in zip(borders, borders[1:]):
        yield int(part[start]) + 1, _packed(pairs[start:stop], holders[start:stop])


def _merge(runs: list[list[np.ndarray]]) -> list[array]:
    """Count each pair over sorted runs of (pairs, documents), and answer
    every run in its own order: twice the pair's count, plus 1 if no pair of
    its first id has a higher one."""
    def stream(run: int, pairs: np.ndarray, docs: np.ndarray):
        for i in range(0, len(pairs), 4096):
            yield from zip(pairs[i:i + 4096].tolist(), repeat(run), docs[i:i + 4096].tolist())

    answers = [array("q") for _ in runs]
    merged = heapq.merge(*(stream(i, *run) for i, run in enumerate(runs)))
    for _, own in groupby(merged, key=lambda x: x[0] >> 16):
        counted = []
        for _, same in groupby(own, key=itemgetter(0)):
            _, holders, docs = zip(*same)
            counted.append((sum(docs), holders))
        most = max(counted, key=itemgetter(0))[0]
        for count, holders in counted:
            answer = 2 * count + (count == most)
            for run in holders:
                answers[run].append(answer)
    return answers


def token_alignment(docs: DataFrame, path_a: str, path_b: str, block: int = BLOCK) -> DataFrame:
    """How the tokens of each text line up, and how usual its links are.

    The tokenizers are a byte-level one (A), which encodes a blank and the
    text, and a piece one (B), which adds the blank itself.  Where tokens of
    both end at the same byte, a group of tokens ends.  Two tokens are linked
    if their bytes overlap.  A pair of ids counts once per document with such
    a link.

    Returns per row ``doc_id``, the numbers of tokens (``n_a``, ``n_b``),
    groups and links, ``n_best`` (links whose pair has the highest count of
    all pairs of its A id), ``count_sum`` (of the counts of all links) and the
    checksum of the groups.  Null and empty texts, and those that one of the
    tokenizers changes, have no tokens: zeros and an empty checksum.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // block

    def write(batches):
        encode, task, number = aligner(path_a, path_b), TaskContext.get().partitionId(), 0
        held, rows, links = 0, [], []

        def close():
            data = list(_block_rows(number, parts, rows, links))
            return pa.record_batch([pa.array([task << 32 | number] * len(data), pa.int64()),
                                    pa.array([p for p, _ in data], pa.int32()), pa.array([d for _, d in data], pa.binary())],
                                   ["block", "part", "data"])

        for batch in batches:
            for i in range(0, len(batch), 64):
                part = batch.slice(i, 64)
                texts = part["text"].to_pylist()
                for doc, text, found in zip(part["doc_id"].to_pylist(), texts, encode.align(texts)):
                    if found:
                        groups, own, n = found
                        counts = [n & (1 << 40) - 1, n >> 40 & (1 << 40) - 1, n >> 80, len(own)]
                        rows.append((doc, *counts, hashlib.sha256(groups).hexdigest()))
                    else:
                        own = np.zeros(0, "u4")
                        rows.append((doc, 0, 0, 0, 0, ""))
                    links.append(own)
                    held += len(own) * 4
                if held > block:
                    yield close()
                    held, rows, links, number = 0, [], [], number + 1
        if rows:
            yield close()

    def count(runs: pd.DataFrame) -> pd.DataFrame:
        answers = _merge([_unpacked(d, 2) for d in runs["data"]])
        return pd.DataFrame({"block": runs["block"], "part": runs["part"],
                             "data": [_packed(np.frombuffer(a, "i8")) for a in answers]})

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        table, size, (at, times), *answers = (
            data if part == -2 else _unpacked(data, 2 if part == 0 else 1)
            for part, data in rows.sort_values("part")[["part", "data"]].itertuples(index=False))
        found = pa.ipc.open_stream(zstandard.decompress(table)).read_pandas()
        answer = np.concatenate([a[0] for a in answers])[at] if answers else at
        ends = np.cumsum(size[0])
        total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[ends], prepend=0)
        return found.assign(n_best=total(times * (answer & 1)), count_sum=total(times * (answer >> 1)))

    schema = "block long, part int, data binary"
    written = materialise(docs.select("doc_id", "text").mapInArrow(write, schema))
    counted = written.where("part > 0").groupBy("part").applyInPandas(count, schema)
    return written.where("part <= 0").union(counted).groupBy("block").applyInPandas(finish, _RESULT)
