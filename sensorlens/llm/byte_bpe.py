"""Byte-level BPE encoding and decoding of whole texts by corpus-level merge replay.

The distinct pieces of a batch of texts are laid out as one row of symbols. An inverted index
leads from each possible merge to the positions where its pair stands. Merges are then applied
in rank order, each to all its positions at once, and only the pairs beside a merged position
enter the index anew. The ids equal those of applying the ranks to every piece on its own.

Token ids travel packed: a binary column of little-endian unsigned 32-bit integers
(``numpy.frombuffer(value, "<u4")`` reads it).

Null and empty texts give no ids and decode to no bytes. Repeated rows are encoded alike, an
empty table gives an empty table, and other columns are kept unless they bear the name of a
result column.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How a text is cut into pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of chunks (and 32 for each chunk) that a worker remembers before it starts afresh; this
#: bounds its memory only.
REMEMBERED = 12_000_000
#: Bytes of texts, or of ids, that a worker takes up at a time.
PART_BYTES = 8_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The token ranks of a vocabulary file with a base64 token and its rank on every line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class MergeReplay:
    """Encodes sets of distinct pieces with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        merges = {}  # every pair of tokens that together make a token: left << 32 | right
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    merges[left << 32 | right] = rank
        self.pairs = np.array(sorted(merges), dtype=np.int64)
        self.merged = np.array([merges[pair] for pair in self.pairs.tolist()], dtype=np.int64)

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges into; -1 where there is none."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pairs) & (left >= 0), self.merged[at], -1)

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """The packed ids of every piece (none may be empty)."""
        if not pieces:
            return []
        sizes = np.array([len(piece) for piece in pieces])
        ends = np.cumsum(sizes)
        total = int(ends[-1])
        piece_of = np.repeat(np.arange(len(pieces)), sizes)
        symbols = np.append(self.single[np.frombuffer(b"".join(pieces), np.uint8)], -1)
        after, before = np.arange(1, total + 2), np.arange(-1, total)
        after[ends - 1] = after[total] = before[ends - sizes] = total  # the spare symbol at the end merges with nothing
        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def note(places: np.ndarray) -> None:
            """Enter the pairs that start at ``places`` in the index."""
            ranks = self._ranks_of(symbols[places], symbols[after[places]])
            able = ranks >= 0
            places, ranks = places[able], ranks[able]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            starts = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1]))
            for rank, start, stop in zip(ranks[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(ranks)]):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(queue, rank)
                index[rank].append(places[start:stop])

        note(np.arange(total))
        while queue:
            rank = heapq.heappop(queue)
            places = np.sort(np.concatenate(index.pop(rank)))
            places = places[np.append(True, places[1:] != places[:-1])]
            places = places[self._ranks_of(symbols[places], symbols[after[places]]) == rank]
            if not len(places):
                continue  # earlier merges have taken these symbols
            # One merge in each piece: it may make a pair that goes before the next place.
            first = np.append(True, piece_of[places[1:]] != piece_of[places[:-1]])
            if not first.all():
                index[rank] = [places[~first]]
                heapq.heappush(queue, rank)
            at = places[first]
            taken = after[at]
            symbols[at], symbols[taken] = rank, -1
            after[at] = after[taken]
            before[after[at]] = at
            note(np.concatenate([before[at], at]))
        left = symbols[:total] >= 0
        packed = symbols[:total][left].astype("<u4").tobytes()
        stops = (4 * np.cumsum(left)[ends - 1]).tolist()
        return [packed[a:b] for a, b in zip([0, *stops], stops)]


class TextCodec:
    """Encodes texts, remembering the ids of chunks and pieces it has met.

    A chunk is what stands between two single spaces, with the space before it. The split
    pattern always cuts before a space that a visible character follows, so chunks can be cut
    into pieces one by one.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.replay = MergeReplay(ranks)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.wide_space = regex.compile(r" (?=\s|$)").search
        self.pieces: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}
        self.held = 0

    def _learn_pieces(self, cut: Iterable[list[str]]) -> None:
        new: dict[str, bytes] = {}
        for piece in set().union(*cut) - self.pieces.keys():
            raw = piece.encode("utf-8", "surrogatepass")
            whole = self.replay.ranks.get(raw)
            if whole is None:
                new[piece] = raw
            else:
                self.pieces[piece] = whole.to_bytes(4, "little")
        for piece, ids in zip(new, self.replay.encode(list(new.values()))):
            self.pieces[piece] = ids

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        if self.held > REMEMBERED:
            self.chunks.clear()
            self.pieces.clear()
            self.held = 0
        rows: list[tuple[list[str], list[str]]] = []  # pieces of the start, then chunks
        for text in texts:
            if not text:
                rows.append(([], []))
            elif self.wide_space(text):
                rows.append((self.split(text), []))
            else:
                first, *chunks = text.split(" ")
                rows.append((self.split(first), chunks))
        new = set().union(*(chunks for _, chunks in rows)) - self.chunks.keys()
        words = [chunk for chunk in new if chunk.isalpha()]  # each is a single piece
        other = list(new.difference(words))
        spaced, cut = [" " + word for word in words], [self.split(" " + chunk) for chunk in other]
        self._learn_pieces([spaced, *(start for start, _ in rows), *cut])
        self.held += sum(len(part) + 32 for parts in (new, *(start for start, _ in rows)) for part in parts)
        ids_of = self.pieces.__getitem__
        self.chunks.update(zip(words, map(ids_of, spaced)))
        self.chunks.update((chunk, b"".join(map(ids_of, pieces))) for chunk, pieces in zip(other, cut))
        chunk_ids = self.chunks.__getitem__
        return [b"".join([*map(ids_of, start), *map(chunk_ids, chunks)]) for start, chunks in rows]


def _decoder(ranks: dict[bytes, int]):
    """A function from packed ids to the bytes they stand for."""
    token = {rank: token for token, rank in ranks.items()}.__getitem__
    return lambda packed: [b"".join(map(token, np.frombuffer(ids or b"", "<u4").tolist())) for ids in packed]


def _in_parts(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most about ``PART_BYTES`` (one row at least), to bound memory."""
    values = batch.column(column)
    sizes = np.cumsum(np.array([len(v.as_buffer()) if v.is_valid else 0 for v in values], dtype=np.int64))
    start = 0
    while start < batch.num_rows:
        floor = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, floor + PART_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def _with_binary(df: DataFrame, source: str, targets: list[str], ranks, prepared) -> DataFrame:
    """``df`` with the binary columns ``targets``, which the function ``prepared(ranks)`` makes from
    the values of ``source``."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    kept = [c for c in df.columns if c not in targets]
    place = kept.index(source)
    result = df.select(*[F.col(f"`{c}`") for c in kept], *[F.lit(None).cast("binary").alias(c) for c in targets])

    def work(batches):
        run = prepared(shared.value)
        for batch in batches:
            for part in _in_parts(batch, place):
                made = [pa.array(column, pa.binary()) for column in run(part.column(place).to_pylist())]
                yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], *made], names=part.schema.names)

    return result.mapInArrow(work, result.schema)


def encode_texts(df: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the packed token ids of every whole text."""
    def prepared(ranks):
        codec = TextCodec(ranks)
        return lambda texts: [codec.encode(texts)]

    return _with_binary(df, text, [ids], ranks, prepared)


def decode_ids(df: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for."""
    def prepared(ranks):
        decode = _decoder(ranks)
        return lambda packed: [decode(packed)]

    return _with_binary(df, ids, [decoded], ranks, prepared)


def encode_and_decode(df: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids",
                      decoded: str = "decoded") -> DataFrame:
    """Add the packed token ids of every whole text, and the bytes that these ids stand for."""
    def prepared(ranks):
        codec, decode = TextCodec(ranks), _decoder(ranks)

        def run(texts):
            packed = codec.encode(texts)
            return [packed, decode(packed)]
        return run

    return _with_binary(df, text, [ids, decoded], ranks, prepared)


def token_digests(df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode every document, decode the ids again, and describe both by count and digest:
    doc_id, n_tokens, ids_sha256, decoded_sha256."""
    coded = encode_and_decode(df.select("doc_id", "text"), ranks)
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
