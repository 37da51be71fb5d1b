"""Token counts, tokenizer alignment and prefix trees against brute force. All texts and chat turns are made up for the tests."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from skewaudit.llm.prefix_trees import TreeNode, insert, prefix_nodes
from skewaudit.llm.token_alignment import Aligner, align_tokenizers
from skewaudit.llm.token_counts import TokenCounter, count_tokens
from skewaudit.llm.tokens import tokenizer_path

#: Characters that tokenizers treat in different ways, and strings of special tokens.
PARTS = [
    "a", "Z", "é", " ", "  ", "\n", " \n", "\t", "\r", "\x00", "\x1c", "\x85", "\xa0", "​", "　", ",", "'s", "'ll", "'", "9", "½", "漢字", "\U0001f389",
    "́", "ﬁ", "▁", "<|endoftext|>", "<|", "<s>", "<0x41>", "the ", " of", "aaaa",
]
PATH_A, PATH_B = tokenizer_path(), tokenizer_path("piece_bpe_32k.model")


def odd_texts(n: int, seed: int = 3) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices(PARTS, k=pick.randrange(30))) for _ in range(n)]


def test_counts_are_those_of_the_library():
    from tokenizers import Tokenizer

    library, counter = Tokenizer.from_file(PATH_A), TokenCounter(PATH_A)
    texts = [*odd_texts(5000), "x" * 300_000, "ab " * 200_000, "the  end\n" * 60_000]
    assert [counter.count(text) for text in texts] == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_counted_rows(spark):
    rows = [(1, "one two", "x"), (1, "one two", "y"), (None, "é", None), (3, None, ""), (4, "", ""), (5, "word " * 1100, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = sorted(count_tokens(docs, PATH_A).collect(), key=lambda row: (row.doc_id is not None, row.doc_id))
    assert [(row.doc_id, row.n_bytes, row.over_limit) for row in found] == [(None, 2, False), (1, 7, False), (1, 7, False), (3, 0, False), (4, 0, False), (5, 5500, True)]
    assert [row.n_tokens for row in found[1:5]] == [2, 2, 0, 0]
    assert count_tokens(docs.limit(0), PATH_A).collect() == []


def aligned(aligner: Aligner, text: str | None) -> tuple[str, list[tuple[int, int]], int, int]:
    """Groups and links of one text from its whole encodings."""
    a = aligner.a.encode(" " + text, add_special_tokens=False).ids if text else []
    b = aligner.b.encode(text) if text else []
    parts = [aligner.bytes_a[i] for i in a], [aligner.bytes_b[i] for i in b]
    if any(b"".join(own) != (" " + (text or "")).encode() for own in parts):
        return "", [], 0, 0
    ends = [[len(b"".join(own[: k + 1])) for k in range(len(own))] for own in parts]
    groups, links, first = [], [], (0, 0)
    for end in sorted(set(ends[0]) & set(ends[1])):
        last = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append("|".join(",".join(map(str, ids[k:n])) for ids, k, n in zip((a, b), first, last)))
        links.append((a[last[0] - 1], b[last[1] - 1]))
        first = last
    return ";".join(groups), links, len(a), len(b)


@pytest.mark.parametrize("sizes", [{}, {"run_links": 150, "fan_in": 3}])
def test_alignment_matches_brute_force(spark, sizes):
    texts = [*odd_texts(200), *(text.replace("▁", "_") for text in odd_texts(200, 4)), None, "", " ", "hot words " * 3000, "hot words", "hot words"]
    docs = spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], "doc_id long, text string, run string").repartition(3)
    aligner = Aligner(PATH_A, PATH_B)
    expected = [aligned(aligner, text) for text in texts]
    counts = Counter(link for _, links, _, _ in expected for link in links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    found = align_tokenizers(docs, PATH_A, PATH_B, **sizes).orderBy("doc_id").collect()
    assert len(found) == len(texts)
    for row, (groups, links, n_a, n_b) in zip(found, expected):
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (n_a, n_b, len(links), len(links))
        assert row.groups_sha256 == (sha256(groups.encode()).hexdigest() if groups else "")
        assert row.n_best == sum(counts[link] == best[link[1]] for link in links) and row.count_sum == sum(counts[link] for link in links)


def test_alignment_of_an_empty_table(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), PATH_A, PATH_B).collect() == []


def test_layouts_of_a_radix_tree_grow_and_keep_their_children():
    root, keys = TreeNode(b""), [bytes([first, second]) for first in range(256) for second in (0, first)]
    for k, key in enumerate(dict.fromkeys(keys)):
        insert(root, key, (k, 1, ""))
        if len(root.layout.children) in (4, 16, 48, 256):
            assert all(root.layout.get(old[0]) for old in keys[: 2 * len(root.layout.children)])
    assert type(root.layout).__name__ == "Full" and len(root.layout.children) == 256 and root.layout.get(7).prefix == b"\x07"


def prefixes(rows: list[tuple], others: list[int]) -> Counter:
    turns = defaultdict(list, {conv: [] for conv in others})
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {conv: tuple(turn[2:] for turn in sorted(own)) for conv, own in turns.items()}
    members, below = defaultdict(list), defaultdict(list)
    for conv, own in turns.items():
        for depth in range(len(own) + 1):
            members[own[:depth]].append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in below[node]) or 1
        saved[node] = sum(saved[child] for child in below[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        if node:
            below[node[:-1]].append(node)
    return Counter(
        (
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(below[node]), leaves[node], saved[node],
            sha256(",".join(str(conv) for conv in sorted(own) if len(turns[conv]) == len(node)).encode()).hexdigest(),
        )
        for node, own in members.items()
    )


@pytest.mark.parametrize("tree_bytes", [1, 500, 8_000_000])
def test_prefix_nodes_match_brute_force(spark, tree_bytes):
    pick = random.Random(tree_bytes)
    rows = [(conv, turn, pick.choice(["user", None]), pick.choice(["hello", "well", "", None, "é"])) for conv in range(150) for turn in range(pick.randrange(7))]
    rows += [(conv, turn, "user", f"again {turn}") for conv in range(200, 260) for turn in range(3)]  # many equal conversations
    rows += [(300, turn, "user", "on and on") for turn in range(400)] + [(301, None, "user", "first"), (301, 0, "user", "then"), (None, 1, "user", "nobody's")]
    turns = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, path string")
    silent = [*range(150), 400, 401]
    found = prefix_nodes(turns, spark.createDataFrame([(conv,) for conv in silent], "conv_id long"), tree_bytes).collect()
    assert Counter(map(tuple, found)) == prefixes(rows, silent)


def test_prefix_nodes_of_an_empty_table(spark):
    assert prefix_nodes(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
