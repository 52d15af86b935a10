import random
import re

from flatreg.llm import jaccard_join
from flatreg.llm.components import connected_components

SCHEMA = "doc_id long, text string"


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """(doc_id, shingles, component) by comparing all pairs."""
    sets = [shingle_set(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(i for (i, _), h in zip(rows, group, strict=True) if h == g) for g in set(group)}
    return sorted((i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group, strict=True))


def found(spark, rows):
    return sorted(tuple(r) for r in jaccard_join.similarity_groups(spark.createDataFrame(rows, SCHEMA)).collect())


def edited(draw, words, changes):
    words = list(words)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return words


def test_groups_match_brute_force(spark):
    draw = random.Random(1)
    rows = []
    for length in (3, 5, 6, 9, 20, 40, 68, 70, 90, 150, 400, 1200):
        first = [f"w{draw.randrange(5000)}" for _ in range(length)]
        family = [first]
        for _ in range(10):
            family.append(edited(draw, draw.choice(family), draw.randrange(1 + length // 15)))
            family.append(draw.choice(family)[: int(length * draw.uniform(0.7, 1))] or first)
        rows += [(0, " ".join(words)) for words in family]
    draw.shuffle(rows)
    rows = [(i, t) for i, (_, t) in enumerate(rows)]
    assert found(spark, rows) == brute_force(rows)


def test_boundary_of_the_similarity(spark):
    """Sets of 7 shingles that share 6 of 8 link at exactly 0.75; one shared shingle less does not."""
    words = [f"w{i}" for i in range(12)]
    rows = [(1, " ".join(words[:11])), (2, " ".join(words[1:])), (3, " ".join(words[2:] + ["x"]))]
    assert found(spark, rows) == brute_force(rows)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one\x0btwo"), (6, "one two"), (7, "long " * 200_000), (7, "long " * 200_000), (8, "long long long long long")]
    assert found(spark, rows) == brute_force(rows)
    nameless = jaccard_join.similarity_groups(spark.createDataFrame([(None, "a b c"), (9, "a b c")], SCHEMA)).collect()
    assert {tuple(r) for r in nameless} == {(None, 1, None), (9, 1, 9)}
    assert found(spark, [(1, "x")]) == [(1, 1, 1)]
    assert jaccard_join.similarity_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_ids_with_other_texts_make_no_false_link(spark):
    words = [f"w{i}" for i in range(40)]
    other = [f"v{i}" for i in range(40)]
    rows = [(1, " ".join(words)), (1, " ".join(other)), (2, " ".join(words[1:])), (3, " ".join(other[1:])), (4, None), (1, None)]
    got = jaccard_join.similarity_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r) for r in got) == brute_force(rows)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (None, 3), (300, 299), (299, 300)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {299: 299, 300: 299}


def test_only_wanted_texts_are_shuffled(spark, capsys):
    docs = spark.createDataFrame([(i, f"text {i % 3}") for i in (*range(20), 4, 5)] + [(4, "another")], SCHEMA)
    wanted = spark.createDataFrame([(4, 40), (5, 50)], "doc_id long, node long")
    for sent, join in ((2, "BroadcastHashJoin"), (1, "SortMergeJoin")):
        texts = jaccard_join.texts_of(docs, wanted, sent)
        texts.explain()
        assert join in capsys.readouterr().out
        assert sorted(map(tuple, texts.collect())) == [(40, "another"), (40, "text 1"), (50, "text 2")]
