import random

from flatreg.llm import decontaminate


def corpus():
    """Test items, and documents that hold exact, edited or no copies of them; all words are made up."""
    draw = random.Random(3)
    prose = lambda n: [f"w{int(3000 * draw.random() ** 2)}" for _ in range(n)]
    items = [(i, " ".join(prose(draw.randrange(12, 60)))) for i in range(60)]
    docs, want = [], set()
    for i, text in items:
        words = text.split()
        if i % 3 == 1:  # every eighth word changed, one left out, one added
            words = [f"x{j}" if j % 8 == 5 else w for j, w in enumerate(words)]
            words = words[:4] + words[5:9] + ["extra"] + words[9:]
        if i % 3 < 2:
            want.add((i, i))
            docs.append((i, " ".join(prose(300) + words + prose(200)).upper() + "."))
        else:
            docs.append((i, " ".join(prose(500))))
    return items, docs, want


def test_exact_and_edited_copies_are_found(spark):
    items, docs, want = corpus()
    docs = spark.createDataFrame([*docs, (99, None), (98, ""), (0, docs[0][1])], "doc_id long, text string")
    items = spark.createDataFrame([*items, (70, None), (71, "two words")], "item_id long, text string")
    got = decontaminate.find_leaks(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want
    assert len(got) == len(want) + 1
    assert all(r.score == 1 for r in got if r.item_id % 3 == 0)
    kept = decontaminate.drop_leaks(docs, items)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({*range(2, 60, 3), 98, 99})


def test_repeated_edited_copies_are_found_beside_an_exact_one(spark):
    item = [f"w{i}" for i in range(15)]
    edited = [f"x{i}" if i in (5, 11) else word for i, word in enumerate(item)]
    docs = [(0, " ".join(item))] + [(i, f"before {' '.join(edited)} after") for i in range(1, 30)]
    got = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {r.doc_id: r.score for r in got.collect()} == {0: 1.0} | {i: 12 / 15 for i in range(1, 30)}


def test_blocks_of_items_give_the_same_result(spark, monkeypatch):
    items, docs, want = corpus()
    monkeypatch.setattr(decontaminate, "BLOCK_ITEMS", 25)
    got = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want


def test_no_rows_on_either_side(spark):
    docs = spark.createDataFrame([(1, "a b c d")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d")], "item_id long, text string")
    assert decontaminate.find_leaks(docs, items.where("item_id > 1")).count() == 0
    assert decontaminate.drop_leaks(docs, items.where("item_id > 1")).count() == 1
    assert decontaminate.find_leaks(docs.where("doc_id > 1"), items).count() == 0
