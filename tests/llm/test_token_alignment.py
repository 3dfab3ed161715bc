"""Token correspondence against a plain count over all pairs, on invented texts."""

import hashlib
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from streamlens.llm import token_alignment
from streamlens.llm.byte_bpe import ByteBpe, read_tokenizer
from streamlens.llm.pieces import read_model

TEXTS = [
    "Plain words, and some more words.", "Plain words, and some more words.", "naïve façade – 東京 🙂", "  two  spaces\n\tand tabs ",
    "a ▁ mark that one tokenizer takes for a space", "<|endoftext|> is text, so is </s>", "", None, " ", "\n", "x" * 700, "very long " * 15000,
    "Unbelievable internationalisation", "words words words",
]


def tokens(text, tokenizer, processor):
    """Ids with the bytes from and to which each stands, for both tokenizers; nothing if one loses bytes."""
    if not text:
        return [], []
    own = {chr(b): b for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    own |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if chr(b) not in own)}
    first = [(i, bytes(own[c] for c in tokenizer.id_to_token(i))) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids]
    second = []
    for i in processor.encode(text):
        piece = processor.id_to_piece(i)
        second.append((i, bytes([int(piece[3:5], 16)]) if processor.is_byte(i) else piece.replace("▁", " ").encode()))
    out = []
    for side in (first, second):
        if b"".join(raw for _, raw in side) != b" " + text.encode():
            return [], []
        at, spans = 0, []
        for i, raw in side:
            spans.append((i, at, at + len(raw)))
            at += len(raw)
        out.append(spans)
    return tuple(out)


def links_of(a, b):
    found, j = [], 0
    for i, start, end in a:
        while j < len(b) and b[j][2] <= start:
            j += 1
        k = j
        while k < len(b) and b[k][1] < end:
            found.append((i, b[k][0]))
            k += 1
    return found


def groups_of(a, b):
    ends, out = sorted({e for *_, e in a} & {e for *_, e in b}), []
    start = 0
    for end in ends:
        out.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)))
        start = end
    return ends, ";".join(out)


@pytest.mark.parametrize("most", [10**6, 0])
def test_correspondence_equals_a_plain_count(spark, most):
    tokenizer, processor = Tokenizer.from_str(read_tokenizer()), sentencepiece.SentencePieceProcessor(model_proto=read_model())
    tokenizer.encode_special_tokens = True
    texts = [t for t in TEXTS if most or not t or len(t) < 1000]
    rows = [(i, t, "own", 1) for i, t in enumerate(texts)] + [(None, "words words words", "own", 1), (2, texts[2], "own", 1)]
    sides = [tokens(t, tokenizer, processor) for _, t, *_ in rows]
    links = [links_of(*s) for s in sides]
    counts = Counter(pair for own in links for pair in own)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    want = []
    for (doc_id, *_), (a, b), own in zip(rows, sides, links, strict=True):
        ends, text = ([], "") if len(a) > 20000 else groups_of(a, b)
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        want.append((str(doc_id), len(a), len(b), len(ends), len(own), sum(counts[p] == best[p[1]] for p in own), sum(counts[p] for p in own), digest))
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, copies long").repartition(3)
    got = token_alignment.token_correspondence(docs, read_tokenizer(), read_model(), most)
    got = sorted((str(r.doc_id), r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in got.collect())
    for mine, theirs in zip(got, sorted(want), strict=True):
        assert mine == theirs if theirs[1] <= 20000 else mine[:3] == theirs[:3]
    assert token_alignment.token_correspondence(docs.limit(0), read_tokenizer(), read_model(), most).count() == 0


def test_long_runs_of_white_space_are_encoded():
    encoder = ByteBpe(read_tokenizer())
    assert len(encoder.encode(" " * 1_000_000 + "a")) == 1_000_000
    assert encoder.encode("<|endoftext|>") == [50256] and len(ByteBpe(read_tokenizer(), plain=True).encode("<|endoftext|>")) > 1
