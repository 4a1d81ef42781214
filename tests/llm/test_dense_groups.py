"""Near duplicates where many texts are alike but not all of them similar enough."""

import random
from itertools import combinations

from berthwise.llm import near_duplicates


def _edited_copies(rng, base, count, edits):
    """Copies of ``base`` with words replaced at random places (made-up text)."""
    for _ in range(count):
        words = list(base)
        for place in rng.sample(range(len(words)), edits):
            words[place] = f"w{rng.randrange(10**9)}"
        yield " ".join(words)


def _brute_force_groups(texts):
    def shingles(text):
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return dict(enumerate(group))


def test_groups_beside_a_distant_hub_are_found(spark, monkeypatch):
    # Small blocks, so that one neighbourhood is dealt to several of them.
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    rng = random.Random(5)
    base = [f"b{i}" for i in range(220)]
    texts = list(_edited_copies(rng, base, 60, 7))
    for centre in _edited_copies(rng, base, 6, 9):
        texts += _edited_copies(rng, centre.split(), 15, 3)
    expected = _brute_force_groups(texts)
    assert 3 < len(set(expected.values())) < len(texts)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(documents).collect()
    assert {r.doc_id: r.component_id for r in found} == expected


def test_a_block_sends_one_link_for_each_pair_of_groups():
    rng = random.Random(6)
    base = [f"b{i}" for i in range(200)]
    sets = [near_duplicates.shingle_set(t, 5) for t in _edited_copies(rng, base, 30, 1)]
    ids = list(range(30))
    block = near_duplicates._Block(ids, list(ids), sets)
    links = [(i, other) for i in ids for other in block.links(i, sets[i])]
    assert len(links) == 29
