"""Benchmark decontamination: which documents hold text of the test questions and answers?

Words are runs of ASCII digits, letters and all characters beyond ASCII, with A-Z
lower-cased.  Every run of ten words of a benchmark item is a pattern; a shorter item is one
pattern as a whole.  All patterns go into one Aho-Corasick automaton whose letters are the
benchmark's words, by number, and one scan of a document's words finds every occurrence of every
pattern.  The automaton takes some 600 bytes per word of the benchmark in each Python process.
"""

from __future__ import annotations

import re
from collections import defaultdict

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.llm.texts import LOWER, NOT_ALPHANUMERIC

WINDOW = 10

#: Lower-cases A-Z and makes a space of every byte that is in no word.
_PLAIN = bytes(32 if apart else low for low, apart in zip(LOWER.tolist(), NOT_ALPHANUMERIC[LOWER].tolist(), strict=True))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SPAN = "array<struct<start: long, end: long>>"
_FOUND = f"doc_id long, n_words long, hits {_SPAN}, spans {_SPAN}, items array<string>"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split()


class Patterns:
    """Windows of benchmark items, and the automaton over them, which each process builds once.

    numbers: a number from 1 for each word; windows: the items of each run of numbers.
    """

    def __init__(self, numbers: dict[bytes, int], windows: dict[tuple[int, ...], list[str]]):
        self.numbers, self.windows = numbers, windows
        self.machine = None

    def __getstate__(self):
        return self.numbers, self.windows

    def __setstate__(self, state):
        self.__init__(*state)

    def scan(self, text: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Hit runs of words (first, end) in order, and the items whose windows occur."""
        if self.machine is None:
            self.machine = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
            for window, items in self.windows.items():
                self.machine.add_word(window, (len(window), items))
            self.machine.make_automaton()
        runs: list[tuple[int, int]] = []
        items: set[str] = set()
        number = self.numbers.get
        for last, (n, of) in self.machine.iter(tuple([number(word, 0) for word in text])) if self.windows and text else ():
            start = last + 1 - n
            items.update(of)
            while runs and start <= runs[-1][1]:
                start = min(start, runs.pop()[0])
            runs.append((start, last + 1))
        return runs, items


def patterns(benchmark: DataFrame, window: int = WINDOW) -> Patterns:
    """The automaton for a benchmark (item_id, text)."""
    numbers: dict[bytes, int] = {}
    found: dict[tuple[int, ...], list[str]] = defaultdict(list)
    rows = benchmark.select(F.col("item_id").cast("string"), "text").where("item_id is not null and text is not null").distinct()
    for item, text in rows.toLocalIterator():
        own = [numbers.setdefault(word, len(numbers) + 1) for word in words(text)]
        for key in {tuple(own[i:i + window]) for i in range(max(1, len(own) - window + 1))} if own else ():
            found[key].append(item)
    return Patterns(numbers, dict(found))


def _scan(shared):
    def scan(batches):
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                text = text.as_py()
                own = words(text)
                runs, items = shared.value.scan(own) if own else ([], set())
                spans = []
                if runs:
                    places = [m.span() for m in _WORD.finditer(text)]
                    spans = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in runs]
                out.append({"doc_id": doc, "n_words": len(own), "hits": [{"start": a, "end": b} for a, b in runs],
                            "spans": spans, "items": sorted(items)})
            yield pa.RecordBatch.from_pylist(out, schema=_ARROW)
    return scan


_ARROW_SPAN = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_ARROW = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("hits", _ARROW_SPAN), ("spans", _ARROW_SPAN),
                    ("items", pa.list_(pa.string()))])


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text).

    n_words; n_hit: words inside any occurrence of a benchmark window; n_items and item_ids:
    the items these windows are from; spans: the hit passages as character offsets into the
    original text; contaminated: is there any?  Null and empty texts have no words.  Null
    item ids and items without words match nothing.  Repeated rows give repeated results.
    Further columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(patterns(benchmark))
    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scan(shared), _FOUND)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.col("items").alias("item_ids"), "spans", (F.size("items") > 0).alias("contaminated"))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` without any benchmark window, with all their columns.  Null texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(patterns(benchmark))

    def clean(batches):
        for batch in batches:
            yield batch.filter(pa.array([not shared.value.scan(words(text.as_py()))[0] for text in batch["text"]], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)


def find_contamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Scan all documents for the benchmark; item ids are also given as one digest."""
    found = find_contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated", "spans")
