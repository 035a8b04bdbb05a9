"""Links between tokens against byte-by-byte comparison, on small made-up texts."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from listenlab.llm import alignment, queries

TEXTS = ["Hello world, hello  there", "naïve café 12,345\n\n\tx", "<|endoftext|> is text, </s> too", "word", "日本語 and кириллица", "a" * 300 + " " + "ab" * 40,
         None, "", " ", "has ▁ in it", "ﬁ\x00​", "hello world", "🎉🎉 party", "tabs\t\tand \r\n ends "]


def cuts(draw, size):
    return np.array(sorted({*draw.sample(range(1, size), draw.randint(0, size - 1)), size}))


def spans(ends):
    return list(zip([0, *ends[:-1].tolist()], ends.tolist()))


def test_products_match_comparing_every_pair(monkeypatch):
    draw = random.Random(1)
    for case in range(200):
        monkeypatch.setattr(alignment, "BLOCK_BYTES", draw.choice([1, 7, 1 << 20]))
        size = draw.randint(1, 40)
        a, b = cuts(draw, size), cuts(draw, size)
        shared = {(i, j): min(e, f) - max(s, t) for i, (s, e) in enumerate(spans(a)) for j, (t, f) in enumerate(spans(b)) if min(e, f) > max(s, t)}
        rows, columns, values = alignment.overlap_links(a, b)
        assert dict(zip(zip(rows.tolist(), columns.tolist()), values.tolist())) == shared and len(rows) == len(shared)
        group = lambda end: sum(g < end for g in {*a.tolist()} & {*b.tolist()})
        together = {(i, j) for i, e in enumerate(a) for j, f in enumerate(b) if group(e) == group(f)}
        assert set(zip(*(x.tolist() for x in alignment.shared_group_links(a, b)))) == together
    assert all(len(x) == 0 for x in alignment.overlap_links(np.zeros(0, int), np.zeros(0, int)))


def test_product_of_unordered_matrices():
    draw = np.random.default_rng(2)
    for _ in range(50):
        dense = [draw.random((6, 9)) < 0.4, draw.random((9, 5)) < 0.4]
        rows = [[draw.permutation(np.flatnonzero(row)) for row in m] for m in dense]
        a, b = (alignment.Incidence(np.cumsum([0, *map(len, r)]), np.concatenate(r)) for r in rows)
        out = np.zeros((6, 5), int)
        at = alignment.row_products(a, b)
        out[at[0], at[1]] = at[2]
        assert (out == dense[0].astype(int) @ dense[1].astype(int)).all()
        assert np.array_equal(b.transposed(5).starts, np.cumsum([0, *dense[1].sum(axis=0)]))


def by_hand(texts):
    """Tokens, groups and links from the tokenizers' own libraries, one token at a time."""
    a_model, b_model = Tokenizer.from_file(queries.tokenizer_path()), SentencePieceProcessor(model_file=queries.tokenizer_path("piece_bpe_32k.model"))
    a_model.encode_special_tokens = True
    letters = alignment.byte_letters()
    docs = []
    for text in texts:
        if not text:
            docs.append(None)
            continue
        whole = f" {text}".encode()
        a = [(i, bytes(letters[c] for c in a_model.id_to_token(i))) for i in a_model.encode(f" {text}", add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()) for i in b_model.encode(text) for p in [b_model.id_to_piece(i)]]
        same = b"".join(x for _, x in a) == b"".join(x for _, x in b) == whole
        docs.append([{sum(len(x) for _, x in side[: k + 1]): i for k, (i, _) in enumerate(side)} for side in (a, b)] if same else None)
    counts = Counter((a[e], b[e]) for a, b in filter(None, docs) for e in a.keys() & b.keys())
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for doc in docs:
        if doc is None:
            yield 0, 0, 0, 0, 0, 0, ""
            continue
        a, b = doc
        ends, groups, start = sorted(a.keys() & b.keys()), [], 0
        for end in ends:
            groups.append("|".join(",".join(str(i) for e, i in side.items() if start < e <= end) for side in doc))
            start = end
        links = [(a[e], b[e]) for e in ends]
        yield (len(a), len(b), len(ends), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest())


@pytest.mark.parametrize("broadcast", [0, 48 << 20])
def test_aligned_documents_match_a_plain_comparison(spark, tmp_path, monkeypatch, broadcast):
    monkeypatch.setattr("listenlab.llm.storage.BROADCAST_BYTES", broadcast)
    rows = list(enumerate(TEXTS)) + [(3, "word"), (None, "word"), (99, "many words " * 5000)]
    spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, a int, times int").write.parquet(f"{tmp_path}/documents.parquet")
    found = [tuple(r) for r in queries.aligned_tokens(spark, str(tmp_path)).collect()]
    key = lambda r: (r[0] is None, r)
    assert sorted(found, key=key) == sorted(((i, *r) for (i, _), r in zip(rows, by_hand([t for _, t in rows]))), key=key)


def test_other_links(spark):
    docs = spark.createDataFrame([(1, "unbelievably misaligned tokenisations")], "doc_id long, text string")
    paths = queries.tokenizer_path(), queries.tokenizer_path("piece_bpe_32k.model")
    end, overlap, group = (alignment.align(docs, *paths, links=kind).first() for kind in ("end", "overlap", "group"))
    assert end.n_links == end.n_groups < overlap.n_links <= group.n_links and sum(p.times for p in group.pairs) == group.n_links
    assert alignment.align(docs.limit(0), *paths).count() == 0


def test_long_runs_of_white_space():
    ids = alignment.byte_level_tokens(queries.tokenizer_path())[0](" " * 1_100_000 + "x")
    assert len(ids) > 1
