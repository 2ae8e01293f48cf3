"""Byte-level BPE encoding and decoding of whole texts.

The vocabulary is a rank file: one line per token with its bytes in base64 and its
rank, which is also its id. A text is split by a pattern, and each match is encoded on
its own: starting from single bytes, the neighbouring pair with the lowest rank (the
leftmost of equals) is merged until no pair is in the vocabulary. A match that is in
the vocabulary as it stands is that one token.

Merging uses a segment tree over the byte positions of a match. A leaf holds the rank of
the pair that starts at its position, each inner node the least of its children, and the
root therefore the next merge; a merge changes three leaves and their ancestors. Many
matches of similar length are merged in step with one another, so that each step is a few
array operations. For short matches, which most are, the least of all positions is found anew
each time instead.

Corpora repeat most of their words, so a task keeps the ids of the stretches it has seen
lately, up to a fixed number, and only merges new ones. Stretches are found, looked up and
replaced by their ids as arrays; only new ones become Python strings.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

#: Splits a text into the stretches that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ASCII_WHITE = np.zeros(256, bool)
_ASCII_WHITE[[0x20, *range(0x09, 0x0E)]] = True
#: UTF-8 of all other white space, as 24-bit numbers; two bytes have a zero before them.
_WIDE_WHITE = np.array([
    int.from_bytes(chr(c).encode()) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
])

#: Stretches whose ids a task keeps; about 50 MB.
KEPT_STRETCHES = 1_000_000
#: Leaves of all segment trees that are merged in step.
_TREE_LEAVES = 1 << 14
#: Pieces of up to two to the power of this many bytes are merged without trees.
_SHORT_LEVELS = 5
#: Characters of text whose new stretches are merged together.
_BLOCK_CHARS = 1 << 21
_NO_PAIR = np.int64(1) << 62


def _blocks(texts: Iterable[str]) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``_BLOCK_CHARS`` characters."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= _BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _stretches(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The first byte of every stretch of ``data`` that can be encoded on its own, in order.

    ``offsets`` has the first byte of each text. No match of the split pattern crosses from a
    character that is no white space to one that is, so a stretch starts at ASCII white space
    behind other characters, and at the start of a text.
    """
    cut = np.zeros(len(data) + 1, bool)
    white = _ASCII_WHITE[data]
    cut[1:-1] = white[1:] & ~white[:-1]
    at = np.flatnonzero(cut[1:-1] & (data[:-1] >= 0x80)) + 1
    last = data[at - 1].astype(np.int64) | data[at - 2].astype(np.int64) << 8
    wide = np.isin(last, _WIDE_WHITE) | np.isin(last | data[at - 3].astype(np.int64) << 16, _WIDE_WHITE)
    cut[at[wide]] = False
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


class BytePairVocabulary:
    """Tokens by rank, and the ranks that neighbouring tokens merge into."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._packed = {token: struct.pack("<I", rank) for token, rank in self.ranks.items()}
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self._pair_keys = np.array(sorted(pairs), np.int64)
        self._pair_ranks = np.array([pairs[k] for k in self._pair_keys.tolist()], np.int64)
        self._byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        self._pieces = regex.compile(SPLIT_PATTERN)
        self.forget()

    def forget(self) -> None:
        """Drop the ids of all stretches, so that a worker waiting for its next task is small."""
        self._kept = pa.array([], pa.large_string())
        self._kept_ids, self._kept_sizes = np.zeros(0, "<u4"), np.zeros(0, np.int64)
        pa.default_memory_pool().release_unused()

    def _pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merged pair, or ``_NO_PAIR``; a token below 0 is none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._pair_keys, keys), len(self._pair_keys) - 1)
        found = (self._pair_keys[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(found, self._pair_ranks[at], _NO_PAIR)

    def _merge_in_step(self, pieces: list[bytes], levels: int) -> list[bytes]:
        """Packed ids of ``pieces``, each of at most ``2 ** levels`` bytes."""
        width, count = 1 << levels, len(pieces)
        column = np.arange(count)
        lengths = np.array([len(p) for p in pieces])
        # Position 0 and the ones behind a piece hold no token, so that every live
        # position has neighbours.
        token = np.full((count, width + 2), -1, np.int64)
        inside = np.arange(1, width + 3)[None, :-1] <= lengths[:, None]
        token[:, 1:][inside[:, : width + 1]] = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, width + 3), (count, 1))
        before = after - 2
        tree = np.full((count, 2 * width), _NO_PAIR, np.int64)

        def leaf(rank: np.ndarray, position: np.ndarray) -> np.ndarray:
            return np.where(rank == _NO_PAIR, _NO_PAIR, rank << levels | position - 1)

        positions = np.broadcast_to(np.arange(1, width + 1), (count, width))
        tree[:, width:] = leaf(self._pair_rank(token[:, 1:-1], token[:, 2:]), positions)
        for level in range(levels - 1, -1, -1):
            low = 1 << level
            tree[:, low: 2 * low] = np.minimum(tree[:, 2 * low: 4 * low: 2], tree[:, 2 * low + 1: 4 * low: 2])

        live = column[tree[:, 1] != _NO_PAIR]
        while len(live):
            best = tree[live, 1]
            here = (best & (width - 1)) + 1
            gone = after[live, here]
            right, left = after[live, gone], before[live, here]
            token[live, here] = best >> levels
            token[live, gone] = -1
            after[live, here] = right
            before[live, right] = here
            tree[live, width + gone - 1] = _NO_PAIR
            tree[live, width + here - 1] = leaf(self._pair_rank(token[live, here], token[live, right]), here)
            has_left = left > 0
            to_left = np.where(has_left, left, here)
            rank = self._pair_rank(token[live, left], token[live, here])
            tree[live, width + to_left - 1] = np.where(has_left, leaf(rank, left), tree[live, width + here - 1])
            nodes, rows = np.stack([gone, here, to_left]) + width - 1, np.stack([live] * 3)
            for _ in range(levels):
                nodes = nodes >> 1
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
            live = live[tree[live, 1] != _NO_PAIR]
        kept = token >= 0
        ids = token[kept].astype("<u4").tobytes()
        ends = (4 * np.cumsum(kept.sum(1))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _merge_short(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Packed ids of ``pieces``, each of at most ``width`` bytes.

        Merges like :meth:`_merge_in_step`, but the next merge of each piece is the least over
        all its positions. For few positions that is less work than keeping a tree.
        """
        count, bits = len(pieces), (width + 1).bit_length()
        lengths = np.array([len(p) for p in pieces])
        # One row per position and one column per piece, read and written by flat indices.
        # Row 0 and those behind a piece hold no token.
        token = np.full((width + 2, count), -1, np.int64)
        raw = np.frombuffer(b"".join([p.ljust(width, b"\0") for p in pieces]), np.uint8).reshape(count, width)
        token[1:-1] = np.where(np.arange(width)[:, None] < lengths, self._byte_ids[raw.T], -1)
        after = np.arange(count, (width + 3) * count).reshape(width + 2, count)
        before = after - 2 * count
        rows = np.arange(width + 2)[:, None]
        merges = np.full((width + 2, count), _NO_PAIR, np.int64)
        rank = self._pair_rank(token[1:-1], token[2:])
        merges[1:-1] = np.where(rank == _NO_PAIR, _NO_PAIR, rank << bits | rows[1:-1])
        all_tokens, all_after, all_before, all_merges = (x.reshape(-1) for x in (token, after, before, merges))
        while True:
            least = merges.min(0)
            live = np.flatnonzero(least != _NO_PAIR)
            if not len(live):
                break
            least = least[live]
            here, merged = (least & ((1 << bits) - 1)) * count + live, least >> bits
            gone = all_after[here]
            right, left = all_after[gone], all_before[here]
            all_tokens[here], all_tokens[gone] = merged, -1
            all_after[here], all_before[right] = right, here
            all_merges[gone] = _NO_PAIR
            for at, rank in ((here, self._pair_rank(merged, all_tokens[right])), (left, self._pair_rank(all_tokens[left], merged))):
                all_merges[at] = np.where(rank == _NO_PAIR, _NO_PAIR, rank << bits | at // count)
        kept = token.T >= 0
        ids = token.T[kept].astype("<u4").tobytes()
        ends = (4 * np.cumsum(kept.sum(1))).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def encode_pieces(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """Packed ids of each distinct piece, a piece being one match of the split pattern."""
        ids: dict[str, bytes] = {}
        by_length: dict[int, list[str]] = {}
        for piece in set(pieces):
            raw = piece.encode()
            whole = self._packed.get(raw)
            if whole is not None:
                ids[piece] = whole
            else:
                by_length.setdefault(len(raw), []).append(piece)
        by_levels: dict[int, list[str]] = {}
        for length, group in by_length.items():
            by_levels.setdefault((length - 1).bit_length(), []).extend(group)
        for levels, group in by_levels.items():
            step = max(1, _TREE_LEAVES >> levels)
            for at in range(0, len(group), step):
                part = group[at: at + step]
                raw = [p.encode() for p in part]
                ids.update(zip(part, self._merge_short(raw, 1 << levels) if levels <= _SHORT_LEVELS else self._merge_in_step(raw, levels)))
        return ids

    def _learn(self, stretches: pa.Array) -> None:
        """Keep the ids of ``stretches``, none of which is kept yet."""
        split = [self._pieces.findall(s) for s in stretches.to_numpy(zero_copy_only=False).tolist()]
        ids = self.encode_pieces(piece for found in split for piece in found)
        packed = [ids[found[0]] if len(found) == 1 else b"".join([ids[p] for p in found]) for found in split]
        self._kept = pa.concat_arrays([self._kept, stretches])
        self._kept_ids = np.append(self._kept_ids, np.frombuffer(b"".join(packed), "<u4"))
        self._kept_sizes = np.append(self._kept_sizes, np.fromiter(map(len, packed), np.int64, len(packed)) // 4)

    def _places(self, stretches: pa.Array) -> np.ndarray:
        """Where each of the distinct ``stretches`` is among the kept ones.

        New ones are learned. If there is no room for them, all others are forgotten first.
        """
        place = pc.index_in(stretches, self._kept)
        if len(self._kept) + place.null_count > KEPT_STRETCHES:
            self.forget()
            place = pc.index_in(stretches, self._kept)
        new = place.is_null().to_numpy(zero_copy_only=False)
        place = place.fill_null(0).to_numpy().astype(np.int64)
        place[new] = len(self._kept) + np.arange(new.sum())
        self._learn(stretches.filter(pa.array(new)))
        return place

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        for block in _blocks(texts):
            raw = [text.encode() for text in block]
            offsets = np.cumsum([0, *map(len, raw)])
            data = b"".join(raw)
            starts = _stretches(np.frombuffer(data, np.uint8), offsets)
            ends = pa.py_buffer(np.append(starts, len(data)))
            found = pa.Array.from_buffers(pa.large_string(), len(starts), [None, ends, pa.py_buffer(data)]).dictionary_encode()
            kept = self._places(found.dictionary)[found.indices.to_numpy()]
            # Each stretch takes its ids from where they are kept.
            sizes = self._kept_sizes[kept]
            after = np.cumsum(np.append(0, sizes))
            shift = (np.cumsum(self._kept_sizes) - self._kept_sizes)[kept] - after[:-1]
            ids = self._kept_ids[np.repeat(shift, sizes) + np.arange(after[-1])]
            bounds = after[np.searchsorted(starts, offsets)].tolist()
            yield from (ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:]))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that little-endian unsigned 32-bit ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_LOADED: dict[str, BytePairVocabulary] = {}


def vocabulary(rank_file: bytes) -> BytePairVocabulary:
    """The vocabulary of a rank file's content, made once per Python process."""
    key = hashlib.sha256(rank_file).hexdigest()
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = BytePairVocabulary(rank_file)
    return _LOADED[key]


def encode_documents(docs: DataFrame, rank_path: str) -> DataFrame:
    """``doc_id, tokens``: the token ids of every text.

    ``docs`` needs ``doc_id`` and ``text``; a null text counts as empty and has no ids.
    Repeated rows are encoded row by row, and further columns are left out. The rank file
    is read on the driver, and its content travels with the job.
    """
    with open(rank_path, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(content.value)
        for batch in batches:
            ids = list(words.encode(t.as_py() or "" for t in batch["text"]))
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], tokens], ["doc_id", "tokens"])
        words.forget()

    return docs.select("doc_id", "text").mapInArrow(encode, _id_type(docs) + ", tokens array<int>")


def token_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every text.

    Encodes each text, decodes the ids again, and gives the digests of both, which shows
    whether two runs or two tokenizers agree without storing the ids. Nulls and repeated
    rows are treated as in :func:`encode_documents`.
    """
    with open(rank_path, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(content.value)
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            for ids in words.encode(t.as_py() or "" for t in batch["text"]):
                counts.append(len(ids) // 4)
                of_ids.append(hashlib.sha256(ids).hexdigest())
                of_text.append(hashlib.sha256(words.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )
        words.forget()

    schema = _id_type(docs) + ", n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(digest, schema)


def _id_type(docs: DataFrame) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
