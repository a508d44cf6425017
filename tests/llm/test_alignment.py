import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stridelab.llm.alignment import token_alignment
from stridelab.sources.storage import materialise

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_tokens(text):
    """Ids and first and last byte of each token of both tokenizers."""
    a, b = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    # Bytes that aren't printable are numbered in order.
    odd = [x for x in range(256) if not (33 <= x <= 126 or 161 <= x <= 172 or x >= 174)]
    letters = {chr(256 + odd.index(x)) if x in odd else chr(x): x for x in range(256)}
    found = []
    for ids, bytes_of in ((a.encode(" " + text, add_special_tokens=False).ids, lambda i: bytes(letters[c] for c in a.id_to_token(i))),
                          (b.encode(text), lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                           else b.id_to_piece(i).replace("▁", " ").encode())):
        at, spans = 0, []
        for i in ids:
            spans.append((i, at, at + len(bytes_of(i))))
            at = spans[-1][2]
        found.append((b"".join(map(bytes_of, ids)), spans))
    return found


def plain_alignment(rows):
    docs = []
    for doc_id, text in rows:
        (bytes_a, a), (bytes_b, b) = plain_tokens(text) if text else ((b"", []), (b"", []))
        if not text or {bytes_a, bytes_b} != {(" " + text).encode()}:
            docs.append((doc_id, [], [], [], ""))
            continue
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        cuts = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = [[",".join(str(i) for i, s, e in side if low <= s < high) for side in (a, b)]
                  for low, high in zip([0, *cuts], cuts)]
        docs.append((doc_id, a, b, links, ";".join("|".join(g) for g in groups)))
    count, best = {}, {}
    for *_, links, _ in docs:
        for pair in set(links):
            count[pair] = count.get(pair, 0) + 1
    for (x, _), n in count.items():
        best[x] = max(best.get(x, 0), n)
    return sorted((d, len(a), len(b), len(g.split(";")) if g else 0, len(links), sum(count[p] == best[p[0]] for p in links),
                   sum(count[p] for p in links), hashlib.sha256(g.encode()).hexdigest() if g else "")
                  for d, a, b, links, g in docs)


def odd_texts(seed: int) -> str:
    """Made-up texts of words, names of control tokens and all kinds of space."""
    r = random.Random(seed)
    parts = ["Hello", "tokenization", "it's", "naïve", "Straße", "数据", "\U0001f600", "é", "<|endoftext|>", "<s>", "<0x0A>",
             "123,456.78", "...", "▁", "\x00", "́x", "don't!", "ﬁ", "İ", "क़"]
    spaces = [" ", " ", " ", "  ", "\n", "\n\n", "\t", "\r\n", " ", " \n ", " ", "\x1c", ""]
    return "".join(r.choice(parts[:r.choice([6, 20])]) + r.choice(spaces[:r.choice([3, 13])]) for _ in range(r.randint(1, 40)))


@pytest.mark.parametrize("block", [200, 12_000_000])
def test_equals_plain_alignment(spark, odd_rows, block):
    rows = [r[:2] for r in odd_rows if r[0] != 4] + [(100 + i, odd_texts(i)) for i in range(150)]
    rows += [(300, "a " * 500), (301, " leading and trailing "), (302, " "), (303, "\n")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n_a int, block string")
    got = sorted(map(tuple, token_alignment(docs.repartition(4), *PATHS, block=block).collect()))
    want = plain_alignment(rows)
    assert got == want
    assert sum(r[1] > 0 for r in want) > 100


def test_long_and_missing_texts(spark, odd_docs, no_docs):
    rows = materialise(token_alignment(odd_docs, *PATHS))
    assert rows.count() == odd_docs.count()
    assert rows.where("doc_id = 4 and n_links > 9000").count() == 1
    assert token_alignment(no_docs, *PATHS).collect() == []
