"""Near-duplicates and repeated passages against brute force, on small made-up texts."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from listenlab.llm import simhash, substrings
from listenlab.operators.components import connected_components

SCHEMA = "doc_id long, text string, fingerprint string, place int"


def frame(spark, texts):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "own", 1) for i, t in texts], SCHEMA)


def prose(draw, n):
    return " ".join(draw.choice("alder birch cedar dogwood elder fir gum hazel ivy juniper".split()) + str(draw.randrange(30)) for _ in range(n))


def bits_by_hand(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_follows_its_definition():
    draw = random.Random(1)
    for text in (None, "", " \n\t", "One", "one TWO", "Ärger über ÄRGER", "a\x0bb c", prose(draw, 40), prose(draw, 20_000)):
        assert simhash.text_fingerprint(text) == bits_by_hand(text)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_groups_are_those_of_all_pairs(spark, distance):
    draw = random.Random(distance)
    prints = [draw.getrandbits(64) - (1 << 63) for _ in range(12)]
    for _ in range(60):  # chains of fingerprints that differ in few bits
        flipped = draw.choice(prints)
        for _ in range(draw.randint(1, 3)):
            flipped ^= 1 << draw.randrange(63)
        prints.append(flipped)
    prints = sorted(set(prints))
    nodes = spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long")
    found = {r.node: r.component for r in connected_components(simhash.close_pairs(nodes, distance)).collect()}
    root = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if ((a ^ b) & (2**64 - 1)).bit_count() <= distance:
                    root[i] = root[j] = min(root[i], root[j])
    assert [found.get(i, i) for i in range(len(prints))] == root


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (None, 3), (200, 150), (200, 150)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {150: 150, 200: 150}


def test_one_document_of_each_group_stays(spark):
    docs = frame(spark, [(5, "same old song"), (3, "Same  old song"), (9, None), (4, ""), (8, "quite another text here"), (8, "quite another text here"), (None, "no id")])
    assert sorted(r.doc_id for r in simhash.keep_one(docs).where("doc_id is not null").collect()) == [3, 4, 8, 8]
    assert simhash.keep_one(docs).columns == docs.columns
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def remaining(texts, window):
    words = [(i, (t or "").encode().split()) for i, t in texts]
    first = {}
    for i, w in words:
        for k in range(len(w) - window + 1):
            key = tuple(w[k : k + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, w in words:
        gone = {k + j for k in range(len(w) - window + 1) if first[tuple(w[k : k + window])] < i for j in range(window)}
        out.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return sorted(out)


@pytest.mark.parametrize("window", [5, 12, 13])
def test_repeats_are_removed_exactly(spark, window):
    draw = random.Random(window)
    shared = [prose(draw, n) for n in (window - 1, window, window + 1, 3 * window)]
    texts = [(i, " ".join(draw.choice([prose(draw, draw.randint(1, 9)), draw.choice(shared)]) for _ in range(6))) for i in range(60)]
    texts += [(100 + i, "\n".join([shared[3], "tail", shared[3]])) for i in range(20)]  # copies that also repeat themselves
    texts += [(200, None), (201, ""), (202, "word"), (203, "ß " * 50 + prose(draw, 30_000) + " " + shared[1]), (204, "x" * 600_000 + " " + shared[2])]
    got = substrings.remove_repeats(frame(spark, texts), window).collect()
    assert sorted(tuple(r) for r in got) == remaining(texts, window)


def test_repeats_with_odd_rows(spark):
    text = "one two three four five six"
    docs = frame(spark, [(1, text), (1, text), (2, text), (None, text)])
    got = substrings.remove_repeats(docs, 4).select("doc_id", "n_removed").collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (1, 0), (1, 0), (2, 6)]
    assert substrings.remove_repeats(docs.where(F.lit(False))).count() == 0
