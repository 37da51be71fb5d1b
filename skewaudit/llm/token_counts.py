"""Numbers of tokens in texts, counted by byte-pair merging without making any token ids.

A word starts as one symbol per byte, in a linked list. A heap gives the adjacent pair that the
tokenizer merges first, again and again, until none is left. Each merge makes one symbol less, so
the count is the number of bytes less that of the merges.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewaudit.llm.tokens import SPACE

#: How the tokenizer cuts a text into words. No merge reaches across their ends.
WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: A place where a long text can be cut without changing its words.
CUT = regex.compile(rf"(?<=[^{SPACE}]) (?=[^{SPACE}])")
BLOCK_CHARS, REMEMBERED = 200_000, 300_000


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it can be seen, else the next one from U+0100 on."""
    seen = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in seen else next(others)) for byte in range(256)]


class MergedWords(dict):
    """The number of tokens of each word, counted when it is first asked for."""

    def __init__(self, symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]):
        super().__init__()
        self.symbols, self.merges = symbols, merges

    def __missing__(self, word: str) -> int:
        symbols = [self.symbols[byte] for byte in word.encode()]
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        merges = self.merges
        heap = [(merges[pair][0], at) for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
        heapify(heap)
        while heap:
            rank, at = heappop(heap)
            behind = after[at]
            if behind >= len(symbols):
                continue
            found = merges.get((symbols[at], symbols[behind]))
            if found is None or found[0] != rank:
                continue  # one of the two has been merged since
            symbols[at], symbols[behind] = found[1], -1
            n -= 1
            behind = after[at] = after[behind]
            if behind < len(symbols):
                before[behind] = at
                if (found := merges.get((symbols[at], symbols[behind]))) is not None:
                    heappush(heap, (found[0], at))
            ahead = before[at]
            if ahead >= 0 and (found := merges.get((symbols[ahead], symbols[at]))) is not None:
                heappush(heap, (found[0], ahead))
        self[word] = n
        return n


class TokenCounter(dict):
    """:meth:`count` gives the number of tokens of a text; the entries are those of strings with a space in front, without white space amid them as a rule.

    ``path`` is a byte-level file of the ``tokenizers`` library. As there, a special token's string inside a text is one token.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        cutter = spec["pre_tokenizer"] or {}
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or (cutter.get("type"), cutter.get("add_prefix_space")) != ("ByteLevel", False):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        vocabulary, merges = spec["model"]["vocab"], {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            merges[vocabulary[left], vocabulary[right]] = rank, vocabulary[left + right]
        self.words = MergedWords([vocabulary[character] for character in byte_characters()], merges)
        special = [regex.escape(token["content"]) for token in spec["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None

    def __missing__(self, string: str) -> int:
        self[string] = n = self._merged(" " + string)
        return n

    def _merged(self, text: str) -> int:
        return sum(map(self.words.__getitem__, WORD.findall(text)))

    def count(self, text: str | None) -> int:
        parts = self.special.split(text or "") if self.special else [text or ""]
        total = len(parts) - 1
        for part in parts:
            at = 0
            while at < len(part):
                cut = CUT.search(part, at + BLOCK_CHARS) if len(part) - at > BLOCK_CHARS else None
                block = part[at : cut.start() if cut else len(part)]
                at += len(block)
                if "  " in block or block[-1] == " ":
                    total += self._merged(block)
                else:  # each space begins a word
                    first, *others = block.split(" ")
                    total += self._merged(first) + sum(map(self.__getitem__, others))
                if len(self) > REMEMBERED or len(self.words) > REMEMBERED:
                    self.clear()
                    self.words.clear()
        return total


COUNTS = "doc_id long, n_bytes long, n_tokens long"


def _count(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    counter = TokenCounter(tokenizer)
    for batch in batches:
        n_tokens = [counter.count(text.as_py()) for text in batch.column(2)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(n_tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes (of the text in UTF-8), n_tokens and over_limit (more than ``limit`` tokens) for every row of ``docs`` (doc_id, text).

    A null text counts as empty and has 0 of both. Texts of any length are counted whole.
    Repeated rows and rows without a doc_id give a row each; an empty table gives none.
    """
    sized = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return sized.mapInArrow(partial(_count, tokenizer=tokenizer), COUNTS).withColumn("over_limit", F.col("n_tokens") > limit)
