import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketsignals.llm import divide_skip
from marketsignals.llm.jaccard_join import (
    JaccardSettings,
    drop_near_duplicates,
    group_jaccard_duplicates,
)
from marketsignals.operators import skew
from tests.llm.corpora import (
    collect_by_id,
    reference_components,
    make_documents_df,
    edge_case_rows,
    words,
)
from tests.support import values


def shingles(text, width):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    }


def near_duplicates():
    """Return a cluster with a third of the rows, a chain of edits, texts sharing a passage, and short random texts."""
    rng = random.Random(5)

    def mutate(tokens, num_edits):
        mutated = list(tokens)
        for _ in range(num_edits):
            mutated[rng.randrange(len(mutated))] = f"edit{rng.randrange(30)}"
        return mutated

    original = words(rng, 120)
    passage = words(rng, 70)
    chain = [words(rng, 100)]
    for _ in range(25):
        chain.append(mutate(chain[-1], 1))
    texts = [*(mutate(original, rng.randrange(5)) for _ in range(70)), *chain]
    texts += [words(rng, rng.randrange(30)) + passage for _ in range(50)]
    texts += [
        rng.choices("aA", k=rng.randrange(9)) + rng.choices("ab", k=rng.randrange(9))
        for _ in range(50)
    ]
    rng.shuffle(texts)
    return [(i - 40, rng.choice(" \n").join(tokens)) for i, tokens in enumerate(texts)]


@pytest.mark.parametrize(
    ("chosen", "max_broadcast_bytes"),
    [
        (JaccardSettings(shard_size=900), 0),
        (JaccardSettings(count_links=True, shard_size=2000), skew.MAX_BROADCAST_BYTES),
        (JaccardSettings(width=2, percent=50), skew.MAX_BROADCAST_BYTES),
    ],
)
def test_groups_match_brute_force(spark, monkeypatch, chosen, max_broadcast_bytes):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    shingle_sets = {
        doc_id: shingles(text, chosen.width) for doc_id, text in near_duplicates()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= chosen.percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    groups_df = group_jaccard_duplicates(
        make_documents_df(spark, near_duplicates()), chosen
    )
    expected = reference_components(shingle_sets, edges)
    assert collect_by_id(groups_df, "n_shingles", "component_id") == {
        n: (len(shingle_sets[n]), expected[n]) for n in shingle_sets
    }
    if chosen.count_links:
        assert Counter(collect_by_id(groups_df, "n_links")) == Counter(
            node for edge in edges for node in edge
        )


def test_edge_case_rows_and_threshold_boundary(spark):
    tokens = [f"w{i}" for i in range(15)]
    rows = [(size, " ".join(tokens[:size])) for size in (10, 12, 14)]
    long_text = edge_case_rows()[5][1]
    rows += [
        *edge_case_rows(),
        (1, long_text + " tail"),
        (2, "É"),
        (3, "é"),
        (4, "ONE"),
        (5, "Pe rasi to."),
        (6, None),
    ]
    groups = values(
        group_jaccard_duplicates(make_documents_df(spark, rows)),
        "doc_id",
        "component_id",
        "n_shingles",
    )
    assert len(groups) == len(rows)
    assert {row[:2] for row in groups if row[0] != row[1]} == {
        (14, 12),
        (9004, 4),
        (9005, 1),
    }
    assert {
        (None, None, 1),
        (9000, 9000, 0),
        (9002, 9002, 0),
        (9004, 9004, 1),
        (12, 12, 8),
    } < set(groups)


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    rows = [
        *[(1, "a b c")] * 3,
        (2, "A  B c"),
        (3, None),
        (3, None),
        (4, ""),
        (None, "a b c"),
        (5, "other"),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert values(deduplicated_df, "doc_id") == [None, 1, 3, 4, 5]


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(-8, 8), min_size=1), min_size=1, max_size=25),
    st.sets(st.integers(-9, 9), min_size=1),
    st.integers(1, 10),
    st.sampled_from([0.0085, 0.5, 100]),
)
def test_divide_skip_finds_all_sets_meeting_min_overlap(
    sets, query, min_overlap, probe_cost
):
    index = divide_skip.InvertedIndex(
        np.array([token for tokens in sets for token in tokens]),
        np.array(list(map(len, sets))),
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(divide_skip, "_PROBE_COST", probe_cost)
        matches = list(
            index.search(np.array(sorted(query)), min_overlap, lambda start: start)
        )
    assert matches == [
        (i, len(tokens & query))
        for i, tokens in enumerate(sets)
        if len(tokens & query) >= min_overlap
    ]


def test_near_duplicate_group_yields_spanning_tree_instead_of_all_pairs():
    common_fields = {"size": 101, "copies": 1, "rarity": 0.0}
    shingle_sets = pa.Table.from_pylist(
        [
            {
                "node": n,
                "component": n,
                "shingles": [*range(100), 1000 + n],
                **common_fields,
            }
            for n in range(500)
        ]
    )
    assert (
        divide_skip.match_sets(
            shingle_sets, shingle_sets, 80, count_links=False
        ).num_rows
        == 499
    )
