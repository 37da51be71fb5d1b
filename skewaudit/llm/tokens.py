"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Characters with the Unicode property White_Space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Characters of text that are encoded together, segments that are learnt together, and segments beyond which only those in use are remembered.
CHUNK_CHARS, LEARNT, REMEMBERED = 2_000_000, 20_000, 300_000


def _among(*ranges: tuple[int, int]) -> np.ndarray:
    """For each byte, whether it lies in one of the ranges."""
    return np.array([any(first <= byte <= last for first, last in ranges) for byte in range(256)])


ALPHANUMERIC = _among((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A))
#: ASCII marks without the apostrophe, which begins tokens such as 's.
MARK = _among((0x21, 0x26), (0x28, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
VISIBLE = _among((0x21, 0x7E))
#: First bytes of characters that are surely no white space; beyond ASCII, that begins with C2, E1, E2 or E3.
SOLID = _among((0x21, 0x7E), (0xC3, 0xDF), (0xE4, 0xF4))


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def segment_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where texts can be cut into segments that can be encoded one by one.

    ``data`` holds the texts in UTF-8, one behind the other; ``starts`` says where those that
    aren't empty begin. Byte-level tokenizers never join across the ends of words (with the
    space in front), marks and white space. Cuts are made where such an end is certain: before
    the last space ahead of a word, between a word and a mark, and around a single line break.
    """
    cut = np.zeros(len(data) + 1, dtype=bool)
    solid, visible, line = SOLID[data], VISIBLE[data], data == 0x0A
    cut[:-2] = (data[:-1] == 0x20) & solid[1:]
    cut[starts[1:] - 1] = False  # the word behind the space is another text's
    word = ALPHANUMERIC[data]
    word[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # accented Latin letters
    cut[1:-1] |= (word[:-1] & MARK[data[1:]]) | (visible[:-1] & line[1:])
    cut[2:-1] |= visible[:-2] & line[1:-1] & solid[2:]
    cut[starts] = True
    return np.flatnonzero(cut[:-1])


class Encoder:
    """Encodes texts with a byte-level tokenizer, each distinct segment once.

    The ids of a text are bytes: little-endian unsigned 32-bit integers, ended by ``end_id``.
    A special token's string inside a text is that token, as the library has it, or ordinary
    text if ``plain`` is set.
    """

    def __init__(self, path: str, end_id: int = 0, plain: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.end = np.array([end_id], dtype="<u4").tobytes()
        # The library takes these strings out of a text before it looks for words.
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values() if not (plain and token.special)]
        vocabulary = self.tokenizer.get_vocab()
        # In a byte-level vocabulary each character stands for one byte.
        self.widths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.widths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        # The ids of the k-th known segment are ids[bounds[k] : bounds[k + 1]].
        self.known, self.ids, self.bounds = pa.array([], pa.string()), np.zeros(0, dtype="<u4"), np.zeros(1, dtype=np.int64)

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, in order; a null text counts as empty."""
        chunk: list[str] = []
        size = 0
        for text in texts:
            chunk.append(text or "")
            size += len(chunk[-1])
            if size >= CHUNK_CHARS:
                yield from self._encode(chunk)
                chunk, size = [], 0
        yield from self._encode(chunk)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        apart = {k for k, text in enumerate(texts) if any(string in text for string in self.added)}
        data = [b"" if k in apart else text.encode() for k, text in enumerate(texts)]
        ids, bounds = self._encode_segments(b"".join(data), np.cumsum([0, *map(len, data)]))
        for k, text in enumerate(texts):
            own = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4") if k in apart else ids[bounds[k] : bounds[k + 1]]
            yield own.tobytes() + self.end

    def _encode_segments(self, data: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts that stand one behind the other, between ``ends``, and the ends of the texts there."""
        if not data:
            return self.ids[:0], np.zeros_like(ends)
        starts = segment_starts(np.frombuffer(data, dtype=np.uint8), np.unique(ends[ends < len(data)]))
        offsets = np.append(starts, len(data)).astype(np.int32)
        segments = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
        ids, bounds = self._ids_of(self._places(segments.dictionary)[segments.indices.to_numpy()])
        return ids, bounds[np.searchsorted(starts, ends)]

    def _ids_of(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the known segments at ``places``, one behind the other, and the ends of each."""
        first = self.bounds[places]
        counts = self.bounds[places + 1] - first
        bounds = np.append(0, np.cumsum(counts))
        return self.ids[np.repeat(first - bounds[:-1], counts) + np.arange(bounds[-1])], bounds

    def _places(self, segments: pa.StringArray) -> np.ndarray:
        """Which of the known segments these distinct ones are; new ones are encoded first."""
        places = pc.index_in(segments, self.known).fill_null(-1).to_numpy().astype(np.int64)
        if len(self.known) > REMEMBERED:
            used = places[places >= 0]
            self.ids, self.bounds = self._ids_of(used)
            self.known = self.known.take(pa.array(used))
            places[places >= 0] = np.arange(len(used))
        new = np.flatnonzero(places < 0)
        for k in range(0, len(new), LEARNT):
            places[new[k : k + LEARNT]] = self._learn(segments.take(pa.array(new[k : k + LEARNT])))
        return places

    def _learn(self, new: pa.StringArray) -> np.ndarray:
        """Encode new segments, and say where each then stands among the known ones.

        Words with a space in front go to the library as one text, which their widths in bytes cut up again.
        """
        spaced = pc.match_substring_regex(new, r"^ [^\pZ\pC]").to_numpy(zero_copy_only=False)
        order = np.argsort(~spaced, kind="stable")
        new, n_words = new.take(pa.array(order)), int(spaced.sum())
        words = new[:n_words]
        together, *apart = self.tokenizer.encode_batch_fast(["".join(words.to_pylist()), *new[n_words:].to_pylist()], add_special_tokens=False)
        ids = [np.array(encoding.ids, dtype="<u4") for encoding in (together, *apart)]
        ends = np.searchsorted(np.cumsum(self.widths[ids[0]]), np.cumsum(pc.binary_length(words).to_numpy())) + 1
        places = np.empty(len(new), dtype=np.int64)
        places[order] = len(self.known) + np.arange(len(new))
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + ends, self.bounds[-1] + np.cumsum([len(own) for own in ids])[1:]])
        self.known, self.ids = pa.concat_arrays([self.known, new]), np.concatenate([self.ids, *ids])
        return places


@lru_cache(maxsize=1)
def shared_encoder(path: str, end_id: int = 0) -> Encoder:
    """One encoder for all tasks that a Python worker runs, so that each starts with the segments known from earlier ones."""
    return Encoder(path, end_id)
