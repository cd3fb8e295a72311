"""Packing tokenized documents into training sequences of a fixed length.

Pieces are dealt evenly over tasks, each of which packs its share best-fit first and
then improves it by local search. A share holds tens of thousands of pieces, so the
one sequence that each may leave part-filled is a negligible loss, and no task's
memory grows with the corpus.
"""

from __future__ import annotations

import random
import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from ledgerflow.llm.texts import limit_batches
from ledgerflow.session import cut_lineage

CAPACITY = 4096
END_ID = 1
#: Pieces that one task packs, about.
SHARE = 60_000
#: Different chunks of text whose ids a task remembers.
_REMEMBERED = 600_000
#: A word and ASCII punctuation after it.
_WORD = re.compile(r"([^\W\d_]+)([!-/:-@\[-`{-~]*)")
_CONTROLS = r"[\x1c-\x1f]"
_CHUNKS = re.compile(r"(?:\S|[\x1c-\x1f])+")
#: Tries of the local search for each underfull sequence.
_TRIES = 200


class ChunkEncoder:
    """Token ids of texts, encoding each distinct chunk between white space once.

    For byte-level vocabularies that compose and lower-case texts, drop white space,
    split letters from punctuation and mark the ends of words: there no token or
    special string spans two chunks.
    """

    def __init__(self, file: str) -> None:
        self._tokenizer = Tokenizer.from_file(file)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._known: dict[str, bytes] = {}
        # Lower-case composed words need neither the normalizer nor the split pattern.
        self._plain = Tokenizer.from_file(file)
        self._plain.normalizer = None
        self._plain.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        size = self._tokenizer.get_vocab_size()
        self._ends_word = np.array([str(self._tokenizer.id_to_token(i)).endswith("</w>") for i in range(size)])

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn_words(self, words: list[str]) -> None:
        """Encode lower-case words of letters alone in one text; each ends with its only word-end token."""
        text = " ".join(words)
        if not is_normalized("NFC", text):
            return
        ids = np.array(self._plain.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(ends) == len(words):
            data, bounds = ids.tobytes(), [0, *(4 * ends).tolist()]
            self._known.update((w, data[a:b]) for w, a, b in zip(words, bounds, bounds[1:]))

    def _learn(self, chunks: list[str]) -> None:
        """Encode new chunks; a word and the ASCII punctuation after it are encoded apart."""
        known = self._known
        parts = {}
        for chunk in chunks:
            if match := _WORD.fullmatch(chunk):
                word, end = match.groups()
                # A capital sigma lower-cases by its place in Python, but not in the vocabulary's library.
                # Letters that normalisation takes apart may end in a mark, which belongs to the punctuation.
                if (lower := word.lower()).isalpha() and "Σ" not in word and (word.isascii() or is_normalized("NFC", word)):
                    parts[chunk] = lower, end
        words = list({word for word, _ in parts.values()}.difference(known))
        for at in range(0, len(words), 500):
            self._learn_words(words[at : at + 500])
        rest = {c for c in chunks if c not in parts} | {end for _, end in parts.values() if end} | set(words)
        rest = [c for c in rest if c not in known]
        known.update(zip(rest, (i.tobytes() for i in self._ids(rest))))
        known[""] = b""
        known.update((c, known[word] + known[end]) for c, (word, end) in parts.items() if c != word)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the bounds of each text's."""
        if pc.any(pc.match_substring_regex(texts, _CONTROLS)).as_py():
            # The kernel also splits on four control characters that are not white space.
            chunks = pa.array([_CHUNKS.findall(t) for t in texts.to_pylist()], pa.list_(pa.string()))
        else:
            chunks = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
        encoded = chunks.flatten().dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > _REMEMBERED:  # the common chunks are among those at hand
            self._known = {c: ids for c in distinct if (ids := self._known.get(c)) is not None}
        each = list(map(self._known.get, distinct))
        new = [i for i, ids in enumerate(each) if ids is None]
        self._learn([distinct[i] for i in new])
        for i in new:
            each[i] = self._known[distinct[i]]
        ids = np.frombuffer(b"".join(each), "<u4")
        size = np.fromiter(map(len, each), np.int64, len(each)) // 4
        first = np.cumsum(size) - size
        chunk = encoded.indices.to_numpy()
        stops = np.r_[0, np.cumsum(size[chunk])]
        places = np.repeat(first[chunk] - stops[:-1], size[chunk]) + np.arange(stops[-1])
        return ids[places], stops[chunks.offsets.to_numpy() - chunks.offsets[0].as_py()]


_encoders: dict[str, ChunkEncoder] = {}


def _encoder(file: str) -> ChunkEncoder:
    """One encoder per worker process, so that later tasks know the chunks of earlier ones."""
    if file not in _encoders:
        _encoders[file] = ChunkEncoder(file)
    return _encoders[file]


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str, text_col: str, capacity: int, end_id: int) -> DataFrame:
    """``id_col, piece, start, length, ids_crc32`` of every document's pieces.

    A document is its token ids and the end id; null and empty texts are the end id
    alone. Only documents longer than ``capacity`` are cut.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows, starts, lengths, sums = [], [], [], []
                every, bounds = encode(part.column("text"))
                for i, (first, stop) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
                    ids = every[first:stop].tobytes() + end
                    for start in range(0, len(ids), 4 * capacity):
                        own = ids[start : start + 4 * capacity]
                        rows.append(i)
                        starts.append(start // 4)
                        lengths.append(len(own) // 4)
                        sums.append(zlib.crc32(own))
                starts = np.array(starts, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(rows)), pa.array((starts // capacity).astype(np.int32)), pa.array(starts), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                    ["id", "piece", "start", "length", "ids_crc32"],
                )

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    pieces = texts.mapInArrow(cut, f"id {id_type}, piece int, start long, length long, ids_crc32 long")
    return pieces.withColumnRenamed("id", id_col)


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of piece numbers: longest piece first, each into the fullest bin that takes it."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms: list[int] = []  # the rooms that some bin has, in order
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        at = bisect_left(rooms, length)
        if at == len(rooms):
            bins.append([piece])
            where, room = len(bins) - 1, capacity - length
        else:
            room = rooms[at]
            where = by_room[room].pop()
            if not by_room[room]:
                del rooms[at]
            bins[where].append(piece)
            room -= length
        if room:
            if not by_room[room]:
                insort(rooms, room)
            by_room[room].append(where)
    return bins


def improve(bins: list[list[int]], lengths: np.ndarray, capacity: int, seed: int = 0) -> list[list[int]]:
    """Empty underfull bins by moves and swaps that raise the sum of squared fills.

    Takes pairs of underfull bins and moves a piece, or exchanges one piece for one
    or two others, whenever the fuller bin gains and still fits. Squared fill rises
    with every step, so the search cannot cycle.
    """
    size = lengths.tolist()
    full = [b for b in bins if sum(size[p] for p in b) == capacity]
    open_bins = [b for b in bins if sum(size[p] for p in b) < capacity]
    fill = [sum(size[p] for p in b) for b in open_bins]
    chance = random.Random(seed)
    tries = _TRIES * len(open_bins)
    while tries > 0 and len(open_bins) > 1 and sum(fill) <= capacity * (len(open_bins) - 1):
        tries -= 1
        a, b = chance.sample(range(len(open_bins)), 2)
        if fill[a] < fill[b]:
            a, b = b, a
        gain, out, into = _exchange(open_bins[a], open_bins[b], size, capacity - fill[a])
        if not gain:
            continue
        open_bins[a] = [p for p in open_bins[a] if p not in out] + into
        open_bins[b] = [p for p in open_bins[b] if p not in into] + out
        fill[a], fill[b] = fill[a] + gain, fill[b] - gain
        for k in sorted((a, b), reverse=True):
            if fill[k] in (0, capacity):
                if fill[k]:
                    full.append(open_bins[k])
                del open_bins[k], fill[k]
    return full + open_bins


def _exchange(fuller: list[int], other: list[int], size: list[int], room: int) -> tuple[int, list[int], list[int]]:
    """The exchange that fills ``fuller`` most: ``gain, pieces out, pieces in``."""
    best: tuple[int, list[int], list[int]] = (0, [], [])
    ordered = sorted(other, key=size.__getitem__)
    sizes = [size[p] for p in ordered]
    for out in [None, *fuller]:
        free = room + (size[out] if out is not None else 0)
        given = size[out] if out is not None else 0
        gone = [] if out is None else [out]
        at = bisect_left(sizes, free + 1) - 1
        if at >= 0 and sizes[at] - given > best[0]:
            best = (sizes[at] - given, gone, [ordered[at]])
        low, high = 0, len(sizes) - 1  # two pieces for one
        while out is not None and low < high:
            both = sizes[low] + sizes[high]
            if both > free:
                high -= 1
                continue
            if both - given > best[0]:
                best = (both - given, gone, [ordered[low], ordered[high]])
            low += 1
    return best


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """``id_col, piece, start, length, ids_crc32, sequence_id, offset`` per piece.

    Every document's ids, closed by ``end_id``, lie in sequences of at most
    ``capacity`` tokens without gaps. ``tokenizer_file`` must be readable on every
    executor. Repeated rows are packed as often as they occur.
    """
    limit_batches(docs.sparkSession)
    pieces = cut_lineage(token_pieces(docs, str(tokenizer_file), id_col, text_col, capacity, end_id))
    shares = max(1, round(pieces.count() / SHARE))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        lengths = table.column("length").to_numpy()
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        first = TaskContext.get().partitionId() << 32
        for k, own in enumerate(improve(best_fit(lengths, capacity), lengths, capacity)):
            sequence[own] = first + k
            offset[own] = np.cumsum(lengths[own]) - lengths[own]
        yield from table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset)).to_batches()

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return pieces.repartition(shares).mapInArrow(pack, schema)
