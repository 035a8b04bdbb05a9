"""Quality, decontamination, shards and packing on small made-up rows."""

import itertools
import json
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from listenlab.llm import decontamination, packing, quality, queries, sharding
from tests.conftest import as_multiset, duck_views


def prose(draw, n, letters="abcdefghij"):
    return " ".join("".join(draw.choice(letters) for _ in range(draw.randint(2, 7))) for _ in range(n))


def docs_of(spark, rows):
    return spark.createDataFrame([(*r, "own", 3) for r in rows], "doc_id long, text string, lang string, source string, words string, size int")


def test_text_statistics_by_hand(spark):
    texts = ["a b c a b c\nx\n\nx\n \n", "one two", None, "", "# & | <x>\x0by z", "r s t u r s t\nq"]
    rows = quality.text_statistics(docs_of(spark, [(i, t, "en", "s") for i, t in enumerate(texts)])).orderBy("doc_id").collect()
    got = [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows]
    assert got == [(8, 8, 0, 1, 6), (2, 6, 0, 0, 0), (0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (5, 9, 5, 0, 0), (8, 8, 0, 0, 6)]


def test_junk_is_an_outlier_however_much_there_is(spark):
    draw = random.Random(1)
    rows = [(i, prose(draw, draw.randint(60, 400)), None if i % 2 else "en", "s") for i in range(400)]
    rows += [(1000 + i, " ".join(w + "%%%" for w in prose(draw, 200).split()), None if i % 2 else "en", "s") for i in range(80)]
    rows += [(2000, None, "en", "rare"), (2000, None, "en", "rare"), (2001, "lone words", "xx", None)]
    got = quality.flag_outliers(docs_of(spark, rows)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if r.outlier} == set(range(1000, 1080))
    assert quality.flag_outliers(docs_of(spark, rows).limit(0)).count() == 0


def test_copies_in_a_third_of_a_source(spark):
    draw = random.Random(6)
    rows = [(i, prose(draw, draw.randint(60, 400)), "en", ("junk", "clean")[i % 2]) for i in range(600)]
    symbols = " ".join(w + "%%%" for w in prose(draw, 200).split())  # made up for the test
    rows += [(1000 + i, symbols, "en", "junk") for i in range(150)] + [(2000 + i, rows[1][1], "en", "clean") for i in range(150)]
    rows += [(3000 + i, " ".join(w + "%%%" for w in prose(draw, 200).split()), "en", "varied") for i in range(150)]
    rows += [(4000 + i, prose(draw, draw.randint(60, 400)), "en", "varied") for i in range(300)]
    got = quality.flag_outliers(docs_of(spark, rows)).collect()
    assert {r.doc_id for r in got if r.outlier} == {*range(1000, 1150), *range(3000, 3150)}


def test_substituted_passages_are_found(spark):
    draw = random.Random(2)
    items = [(i, prose(draw, n)) for i, n in enumerate((8, 15, 24, 40, 90))] + [(8, "too short"), (9, None), (None, prose(draw, 20))]
    rows, leaks = [(500 + i, prose(draw, 200), "en", "s") for i in range(30)], set()
    for item, text in items[:5]:
        words = text.split()
        for copy in range(12):
            changed = list(words)
            for at in draw.sample(range(len(words)), copy % 4 if len(words) > 14 else 0):
                changed[at] = "other"
            rows.append((item * 20 + copy, f"{prose(draw, 50)}. {' '.join(changed).upper()}! {prose(draw, 9)}", "en", "s"))
            leaks.add((item * 20 + copy, item))
    rows += [(900, None, "en", "s"), (901, "", "en", "s"), (902, "a", "en", "s"), (None, items[2][1], "en", "s"), rows[-1]]
    docs, benchmark = docs_of(spark, rows), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.contaminated(docs, benchmark).collect()}
    assert set(found) == leaks and found[0, 0].first_word == 50
    clean = decontamination.remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == 34
    assert decontamination.contaminated(docs.limit(0), benchmark).count() == decontamination.contaminated(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("copied", [0, 50_000])
def test_short_items_count_word_for_word(spark, monkeypatch, copied):
    monkeypatch.setattr(decontamination, "COPIED_SEEDS", copied)
    draw, rows, leaks = random.Random(8), [], set()
    items = [(n, prose(draw, n)) for n in range(3, 10)]
    for n, text in items:
        changed = text.split()
        changed[draw.randrange(n)] = "other"
        for i, held in enumerate((text, " ".join(changed))):
            # At a text's start, inside and at its end.
            rows += [(100 * n + 10 * i + at, f"{prose(draw, before)} {held} {prose(draw, after)}", "en", "s") for at, (before, after) in enumerate([(0, 9), (9, 9), (9, 0)])]
            leaks |= {(100 * n + 10 * i + at, n) for at in range(3)} if n >= (8 if i else 5) else set()
    found = decontamination.contaminated(docs_of(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == leaks and len(found) == len(leaks)
    assert all(r.share == 1 and r.first_word == (9 if r.doc_id % 10 else 0) for r in found if r.doc_id % 100 < 10)


@pytest.mark.parametrize("n", range(8, 25))
def test_a_mask_matches_whichever_fifth_is_replaced(n):
    places = [sum(1 << start + step for step in mask) for mask in decontamination.MASKS for start in range(n - max(mask))]
    for replaced in itertools.combinations(range(n), n // 5):
        bits = sum(1 << at for at in replaced)
        assert any(not place & bits for place in places), replaced


def test_only_passages_that_count_are_grouped(spark):
    docs = spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "doc_id long, text string")
    plan = decontamination.contaminated(docs, spark.createDataFrame([(1, "one two three four five six seven eight")], "item_id long, text string"))
    lines = plan._jdf.queryExecution().optimizedPlan().toString().splitlines()
    shares = [i for i, line in enumerate(lines) if "Filter" in line and ".share" in line]
    assert shares and min(shares) > next(i for i, line in enumerate(lines) if "Aggregate [doc_id" in line)
    assert [tuple(r) for r in plan.collect()] == [(1, 1, 1.0, 0)]


def test_excerpts_are_found_wherever_they_start(spark):
    draw = random.Random(7)
    words = prose(draw, 70, "abcdefghijklmnop").split()
    cuts = [(start, n) for n in (20, 24) for start in range(70 - n + 1)]
    docs = docs_of(spark, [(i, f"{prose(draw, 30)} {' '.join(words[a : a + n])} {prose(draw, 30)}", "en", "s") for i, (a, n) in enumerate(cuts)])
    found = {r.doc_id: r for r in decontamination.contaminated(docs, spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")).collect()}
    assert set(found) == set(range(len(cuts)))
    assert all(found[i].share == 1 and found[i].first_word == 30 for i, (_, n) in enumerate(cuts) if n == 24)


def leaks_by_hand(docs, items, share=0.8, most=24):
    """Every passage of every item laid along every document, word by word."""
    found = {}
    for (doc, text), (item, wanted) in itertools.product(docs, items):
        words, all_words = text.lower().split(), wanted.lower().split()
        n = min(most, len(all_words))
        for start, at in itertools.product(range(len(all_words) - n + 1), range(-n, len(words))):
            same = sum(at + i >= 0 and words[at + i : at + i + 1] == [all_words[start + i]] for i in range(n))
            if same >= share * n:
                found[doc, item] = max(found.get((doc, item), 0), same / n)
    return found


@pytest.mark.parametrize("copied", [0, 50_000])
def test_leaks_match_comparing_every_passage(spark, monkeypatch, copied):
    monkeypatch.setattr(decontamination, "COPIED_SEEDS", copied)
    draw = random.Random(3)
    items = [(i, prose(draw, draw.randint(8, 30))) for i in range(12)]
    docs = []
    for i in range(60):
        words = draw.choice(items)[1].split()
        cut = draw.choice([0, 0, 0, draw.randint(0, len(words) // 3)])
        words = words[cut : cut + draw.choice([14, 24, 30, 30])]
        for _ in range(draw.randint(0, len(words) // 5 + 1)):
            words[draw.randrange(len(words))] = "other"
        docs.append((i, " ".join([prose(draw, draw.randint(1, 12)), *words, prose(draw, draw.randint(1, 12))])))
    rows = decontamination.contaminated(docs_of(spark, [(*d, "en", "s") for d in docs]), spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = leaks_by_hand(docs, items)
    assert {(r.doc_id, r.item_id): r.share for r in rows} == pytest.approx(expected) and 15 < len(expected) < 60


@pytest.mark.parametrize("copied", [0, 50_000])
def test_held_items_match_every_position(spark, monkeypatch, copied):
    monkeypatch.setattr(decontamination, "COPIED_SEEDS", copied)
    draw = random.Random(9)
    items = [(n, prose(draw, n)) for n in (*range(1, 13), 20, 25, 37, 60)]
    docs = []
    for i in range(160):
        words = items[i % len(items)][1].upper().split()
        for at in draw.sample(range(len(words)), draw.randint(0, len(words) // 5 + i % 2)):
            words[at] = "other"
        cut = draw.choice([0, 0, len(words) // 10])  # the item sticks out at either end
        ends = [prose(draw, draw.randint(1, 12)) if not cut or draw.random() < 0.5 else "" for _ in range(2)]
        docs.append((i, " ".join([ends[0], *words[cut : len(words) - draw.choice([0, cut])], ends[1]])))
    expected = leaks_by_hand(docs, items, most=60)
    odd = [(900, None), (901, ""), (902, "?!"), (None, items[9][1]), docs[0]]
    benchmark = spark.createDataFrame([*items, items[3], (70, None), (71, "..."), (None, "of")], "item_id long, text string")
    rows = decontamination.held_items(docs_of(spark, [(*d, "en", "s") for d in docs + odd]), benchmark).collect()
    assert len(rows) == len(expected) and {(r.doc_id, r.item_id): r.share for r in rows} == pytest.approx(expected)
    assert 80 < len(expected) and {item for _, item in expected} == {n for n, _ in items}
    assert decontamination.held_items(docs_of(spark, [(1, "of", "en", "s")]), benchmark.limit(0)).count() == 0


def test_held_items_match_their_sql(spark, small_tables_dir):
    rows = queries.benchmark_items_held(spark, small_tables_dir).collect()
    assert rows and as_multiset(rows) == as_multiset(duck_views(small_tables_dir).sql(decontamination.HELD_ITEMS_SQL).fetchall())


def test_shards_are_even_and_gapless(spark):
    draw = random.Random(4)
    rows = [(i, prose(draw, draw.randint(1, 60)), "en", "s") for i in range(2000)]
    rows += [(5000 + i, "the same text " * 5, "en", "s") for i in range(1000)]  # a third of all rows
    rows += [(9000, None, None, None), (9000, None, None, None), (None, "", "en", "s")]
    got = sharding.shard_by_size(docs_of(spark, rows), 6).collect()
    slots, size = defaultdict(list), defaultdict(int)
    for r in got:
        slots[r.shard].append(r.slot)
        size[r.shard] += r["size"]
    assert len(got) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) < 1.05 * sum(size.values()) / 6 and min(size.values()) > 0.95 * sum(size.values()) / 6
    text = {r[0]: r[1] for r in rows}
    assert all(r["size"] == len((text[r.doc_id] or "").encode()) + 8 and r.text_crc32 == zlib.crc32((text[r.doc_id] or "").encode()) for r in got)
    assert sharding.shard_by_size(docs_of(spark, rows).limit(0)).count() == 0


def test_packed_sequences_give_the_documents_back(spark):
    draw, path = random.Random(5), queries.tokenizer_path()
    tokenizer = Tokenizer.from_file(path)
    texts = [prose(draw, draw.choice([1, 5, 30, 100, 700])) for _ in range(150)] + [None, "", "é \x1c \n\n  ß<|endoftext|>x", "12 345's don't", "w" * 30_000]
    docs = docs_of(spark, [(i, t, "en", "s") for i, t in enumerate(texts)])
    pieces, rows = defaultdict(list), packing.pack(docs, path, length=256).collect()
    for r in rows:
        pieces[r.doc_id].append(r)
    for i, text in enumerate(texts):
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(r.length == 256 for r in own[1:]) and [r.start for r in own] == np.cumsum([0, *(r.length for r in own[:-1])]).tolist()
    filled = defaultdict(list)
    for r in rows:
        filled[r.sequence_id].append((r.offset, r.length))
    assert all(offset == sum(n for o, n in s if o < offset) for s in filled.values() for offset, _ in s)
    assert len(filled) < 1.1 * sum(r.length for r in rows) / 256 + 4 and packing.pack(docs.limit(0), path).count() == 0


def test_other_vocabularies_run_in_their_own_library(tmp_path):
    with open(queries.tokenizer_path(), encoding="utf-8") as file:
        spec = json.load(file)
    spec["normalizer"] = {"type": "Lowercase"}
    (tmp_path / "t.json").write_text(json.dumps(spec), encoding="utf-8")
    assert packing.encoder(str(tmp_path / "t.json"))("HELLO there").tolist() == packing.encoder(queries.tokenizer_path())("hello there").tolist()


def test_best_fit_and_closing():
    bins = packing.OpenSequences(10, most_open=2, first_id=0)
    assert [bins.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [bins.place(n) for n in (8, 7, 6)] == [(2, 0), (3, 0), (4, 0)]  # the fullest, 2, closes
    assert [bins.place(n) for n in (2, 2)] == [(3, 7), (4, 6)]
    with pytest.raises(IndexError):
        packing.OpenSequences(10, 2, 0)._take(3)
