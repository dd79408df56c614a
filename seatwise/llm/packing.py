"""Best-fit packing: whole documents into as few training sequences as possible.

Only the number of pieces of each length matters for the plan, so the work of planning
doesn't grow with the corpus.  A sequence is filled by a configuration, a list of lengths
that fit together.  The linear program over all configurations (as few as possible, every
piece covered) is solved by multiplicative weights: lengths that are covered less weigh more,
and a knapsack table prices the best filling for every first length.  The solution is
rounded to whole sequences; what is left over goes where it fits best.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.ranks import numbered
from seatwise.llm.storage import keep
from seatwise.llm.texts import chunks

SEQUENCE = 2048
END_OF_TEXT = 0
#: Rounds of multiplicative weights for each solution.
ROUNDS = 40
#: Parts of texts whose ids a process remembers.
_REMEMBER = 500_000


_LATIN = re.compile(r"[\x00-\u024F]+").fullmatch
#: How the tokenizer splits a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Token ids of texts as little-endian unsigned 32-bit numbers.

    folder: holds the tokenizer as byte_bpe_50k.json and its ranks as byte_bpe_50k.tiktoken.

    The tokenizer never joins characters across a single space between two others, so a text
    is encoded space by space, and each such part only once.  Latin parts are merged by rank,
    which gives the same ids several times faster; all others go through the tokenizer itself.
    So do whole texts that hold one of its added tokens, such as <|endoftext|>.
    """

    def __init__(self, folder: str):
        self.folder = folder
        self.known: dict[str, bytes] = {}
        self.tokenizer = None

    def __getstate__(self):
        return self.folder

    def __setstate__(self, folder):
        self.__init__(folder)

    def _load(self) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.has_added = re.compile("|".join(added) or "(?!)").search
        with open(os.path.join(self.folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.by_rank = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _learn(self, parts: list[str]) -> None:
        """Remember the ids of a space and each part; parts neither begin nor end with white space."""
        latin = [x for x in parts if "\n" not in x and _LATIN(x)]
        if latin:
            ids = np.array(self.by_rank(" " + "\n ".join(latin)), "<u4")
            line_feed, = self.by_rank("\n")
            ends = [*(4 * np.flatnonzero(ids == line_feed)).tolist(), 4 * len(ids)]
            raw = ids.tobytes()
            self.known.update(zip(latin, [raw[a:b] for a, b in zip([0, *[x + 4 for x in ends]], ends, strict=False)], strict=True))
        for x in parts:
            if x not in self.known:
                self.known[x] = array("I", self.by_rank(" " + x)).tobytes() if _LATIN(x) else self._ids(" " + x)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if self.tokenizer is None:
            self._load()
        if len(self.known) > _REMEMBER:
            self.known.clear()
        split = [[text] if self.has_added(text) else text.split(" ") for text in texts]
        found = [list(map(self.known.get, parts[1:])) for parts in split]
        missing = [[i for i, known in enumerate(ids, 1) if known is None] for ids in found]
        fresh = {parts[i] for parts, places in zip(split, missing, strict=True) for i in places}
        self._learn([x for x in fresh if x and not x[0].isspace() and not x[-1].isspace()])
        out = []
        for text, parts, ids, places in zip(texts, split, found, missing, strict=True):
            for i in places:
                ids[i - 1] = self.known.get(parts[i])
            if parts[0][-1:].isspace() or any(ids[i - 1] is None for i in places):  # where white space splits depends on what follows
                out.append(self._ids(text))
            else:
                out.append(self._ids(parts[0]) + b"".join(ids))
        return out


_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _pieces(encoder: Encoder, size: int):
    def cut(batches):
        for batch in chunks(batches):
            rows = []
            for doc, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].fill_null("").to_pylist()), strict=True):
                ids += END_OF_TEXT.to_bytes(4, "little")
                n, piece, start = len(ids) // 4, 0, 0
                while start < n:
                    length = n if n <= size else (n - start) % size or size
                    rows.append((doc, piece, start, length, zlib.crc32(ids[4 * start:4 * (start + length)])))
                    piece, start = piece + 1, start + length
            if rows:
                kinds = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                 names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return cut


def _best_fill(price: np.ndarray, lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack table: the highest total price within each room, and the length to take first (0: none)."""
    worth, take = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    for room in range(1, size + 1):
        fit = np.searchsorted(lengths, room, "right")
        worth[room], take[room] = worth[room - 1], -1
        if fit:
            total = price[:fit] + worth[room - lengths[:fit]]
            best = int(total.argmax())
            if total[best] > worth[room]:
                worth[room], take[room] = total[best], lengths[best]
    return worth, take


def _configurations(counts: np.ndarray, size: int, rounds: int) -> Counter:
    """A fractional solution: how often to use each configuration, a falling tuple of lengths."""
    lengths = np.flatnonzero(counts)
    need = counts[lengths].astype(float)
    covered = np.zeros(len(lengths))
    use: Counter = Counter()
    place = {int(x): i for i, x in enumerate(lengths)}
    for _ in range(rounds):
        # prices follow the share of each length in a sequence, raised where little is covered yet
        price = lengths / size * np.exp(np.minimum(covered.mean() - covered, 690))  # e**690 is still a number
        _, take = _best_fill(price, lengths, size)
        # the largest room within each that a further piece is taken for
        used, take = np.maximum.accumulate(np.where(take > 0, np.arange(size + 1), 0)).tolist(), take.tolist()
        for first in lengths[::-1]:
            room, filling = used[size - int(first)], [int(first)]
            while room:
                filling.append(take[room])
                room = used[room - take[room]]
            lack = 1 - covered[place[int(first)]] * 1.0
            amount = need[place[int(first)]] / filling.count(int(first)) / rounds * max(lack, 0.05)
            use[tuple(sorted(filling, reverse=True))] += amount
            for x in filling:
                covered[place[x]] += amount / need[place[x]]
    return use


def plan(counts: np.ndarray, size: int = SEQUENCE, rounds: int = ROUNDS) -> list[tuple[tuple[int, ...], int]]:
    """Configurations and how many sequences to fill by each, for counts[n] pieces of length n.

    Every piece gets a place, and only as many places are planned as there are pieces.
    """
    left = np.array(counts, np.int64)
    chosen: Counter = Counter()
    chosen[(size,)] = int(left[size])
    left[size] = 0
    for _ in range(4):
        if left.sum() < 2:
            break
        for filling, amount in sorted(_configurations(left, size, rounds).items(), key=lambda x: (-sum(x[0]), -x[1], x[0])):
            parts = Counter(filling)
            times = min(int(np.ceil(amount)), *(int(left[x]) // n for x, n in parts.items()))
            if times > 0 and sum(filling) >= size * 0.999:
                chosen[filling] += times
                for x, n in parts.items():
                    left[x] -= n * times
    return [x for x in (chosen + _best_fit(left, size)).items() if x[1]]


def _best_fit(left: np.ndarray, size: int) -> Counter:
    """Longest first, each to the fullest sequence that has room, many equal ones at a time."""
    open_: dict[int, Counter] = defaultdict(Counter)  # room -> fillings
    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            room = min((r for r in open_ if r >= length), default=None)
            if room is None:
                each = min(size // length, n)
                open_[size - each * length][(length,) * each] += n // each
                n %= each
                continue
            filling, there = next(iter(open_[room].items()))
            times = min(n, there)
            open_[room][filling] -= times
            if times == there:
                del open_[room][filling]
                if not open_[room]:
                    del open_[room]
            open_[room - length][(*filling, length)] += times
            n -= times
    return sum(open_.values(), Counter())


def _places(fillings: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, ...]:
    """For runs of pieces numbered within their length: key (length and first number), first sequence, offset."""
    rows, taken, sequence = [], Counter(), 0
    for filling, times in fillings:
        offset = 0
        for length in filling:
            rows.append(((length << 44) + taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 3).T)


def pack(docs: DataFrame, tokenizer: str, size: int = SEQUENCE) -> DataFrame:
    """Token pieces of `docs` (doc_id, text) with their places in sequences of at most `size` tokens.

    tokenizer: folder of the tokenizer files, readable on every executor.  Each document's ids end
    with id 0; null texts count as empty and are that id alone.  Only a longer document is
    cut, its first piece being the shorter one.  Gives doc_id, piece, start (in the document's
    ids), length, ids_crc32, sequence_id and offset.  Repeated rows are packed as often as they
    come; further columns are not read; no rows give no sequences.
    """
    pieces = keep(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_pieces(Encoder(tokenizer), size), _PIECES))
    counts = np.zeros(size + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    places = docs.sparkSession.sparkContext.broadcast(_places(plan(counts, size)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        keys, sequences, offsets = places.value
        key = (length.to_numpy(np.int64) << 44) + number.to_numpy(np.int64)
        at = np.searchsorted(keys, key, "right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + key - keys[at], "offset": offsets[at]})

    order = F.struct("doc_id", "piece")
    return (numbered(pieces, "length", order, "_number")
            .withColumn("_place", place("length", "_number"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "_place.sequence_id", "_place.offset"))


def pack_job(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents with the tokenizer in the folder that TOKENIZER_DIR names."""
    return pack(spark.read.parquet(f"{root}/documents.parquet"), os.environ["TOKENIZER_DIR"])
