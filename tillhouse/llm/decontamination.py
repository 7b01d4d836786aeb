"""Benchmark contamination detection using a single Aho-Corasick automaton.

Texts are normalised to words: runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
The automaton indexes every sliding window of words in every test question and answer, and scans each document once.
Each word in the benchmark vocabulary is encoded as two symbols, which makes the automaton a third of the size of a
character-level one and maps match positions directly to word indices.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    from_json,
    lit,
    sha2,
    struct,
    unhex,
)

from tillhouse.functions.sql import alias_expressions
from tillhouse.llm.arrays import TextBatch, WordBatch
from tillhouse.llm.tasks import (
    prepare_tasks,
    rebatch_by_bytes,
    materialize_step,
    temp_column_name,
    with_struct_fields,
)
from tillhouse.operators.lookups import join_lookups
from tillhouse.sources.scratch import scratch_space

WINDOW_WORDS = 10
# An automaton built from this much benchmark text uses about 300 MB per Python worker.
AUTOMATON_BYTES = 2 << 20

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_SPAN_TYPE = pa.struct(
    {name: pa.int64() for name in ("start", "stop", "first_word", "n_words")}
)
_MATCH_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)
_MATCH_DDL = """n_words bigint, n_hit bigint, item_ids array<string>,
                  spans array<struct<start: bigint, stop: bigint, first_word: bigint, n_words: bigint>>"""


class BenchmarkAutomaton:
    """An automaton that maps each word window in an (item_id, text) table to the items containing it."""

    def __init__(self, items: pa.Table, window: int):
        words = TextBatch.of(items["text"]).words(_SEPARATORS)
        self._vocabulary = words.values.unique()
        self._base = math.isqrt(len(self._vocabulary)) + 1
        encoded = self._spelled(words)
        item_ids_by_pattern = defaultdict(set)
        for item_id, start, stop in zip(
            items["item_id"].to_pylist(),
            words.bounds.tolist(),
            words.bounds[1:].tolist(),
        ):
            if width := min(window, stop - start):
                for pos in range(start, stop - width + 1):
                    item_ids_by_pattern[encoded[2 * pos : 2 * (pos + width)]].add(
                        item_id
                    )
        self._automaton = ahocorasick.Automaton()
        for pattern, item_ids in item_ids_by_pattern.items():
            self._automaton.add_word(
                pattern, (len(pattern) // 2, tuple(item_ids - {None}))
            )
        self._automaton.make_automaton()

    def _spelled(self, words: WordBatch) -> str:
        """Encode each word as two symbols from disjoint ranges, so a match cannot start mid-word."""
        word_ids = (
            pc.index_in(words.values, self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
        symbols = np.stack(
            [1 + word_ids // self._base, 1 + self._base + word_ids % self._base], axis=1
        )
        return symbols.astype("<u4").tobytes().decode("utf-32-le")

    def matches(self, words: WordBatch) -> Iterator[tuple[int, int, tuple[str, ...]]]:
        """Yield (first word index, word count, item ids) for each match that does not cross a text boundary."""
        if len(self._automaton):
            for end, (width, item_ids) in self._automaton.iter(self._spelled(words)):
                first_word = end // 2 + 1 - width
                if words.owners[first_word] == words.owners[end // 2]:
                    yield first_word, width, item_ids


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Find benchmark text in each document, adding ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` columns.

    ``benchmark`` must have an item_id and the ``text_columns``, such as a question and an answer. A value shorter than
    ``window`` words forms a single window, and a value with no words is skipped. ``n_hit`` counts the words covered by
    any matching window. ``item_ids`` holds the distinct matched ids, sorted as strings; an item with a null id counts
    towards ``n_hit`` but is not listed. ``spans`` are the maximal runs of matched words, as character offsets
    ``text[start:stop]`` into the original text. Null or empty text has no words.

    The benchmark size is checked before broadcasting. If it fits in ``automaton_bytes``, documents are not shuffled.
    A larger benchmark is hash-partitioned into shards, with the same result. Each additional shard costs one more
    scan of the texts, and only its matches are materialized and joined back.
    """
    prepare_tasks(docs.sparkSession)
    items = benchmark.select(
        col("item_id").cast("string"), explode(array(*text_columns)).alias("text")
    ).distinct()
    benchmark_bytes = items.selectExpr(
        "sum(octet_length(concat_ws(' ', item_id, text)))"
    ).first()[0]
    n_shards = math.ceil((benchmark_bytes or 1) / automaton_bytes)
    *prior_shards, last_shard = (
        items.filter(f"pmod(xxhash64(item_id, text), {n_shards}) = {i}")
        for i in range(n_shards)
    )
    prior_col = temp_column_name()
    df = (
        _with_matches(docs, prior_shards, window, prior_col)
        if prior_shards
        else docs.withColumn(prior_col, _empty_match_result())
    )
    return with_struct_fields(
        df, _scan_texts(_broadcast(last_shard), window, col(prior_col))
    ).drop(prior_col)


def _with_matches(
    docs: DataFrame, shards: Sequence[DataFrame], window: int, output_col: str
) -> DataFrame:
    """Add the struct column ``output_col`` with the item_ids and spans matched by the given benchmark shards."""
    digest = unhex(sha2("text", 256)).alias("digest")
    with scratch_space(docs.sparkSession) as scratch:
        shard_matches = []
        for items in map(_broadcast, shards):
            scanned = with_struct_fields(
                docs.select("text"), _scan_texts(items, window, _empty_match_result())
            )
            shard_matches.append(
                materialize_step(
                    scanned.filter("n_hit > 0")
                    .select(digest, "item_ids", "spans")
                    .distinct(),
                    scratch,
                )
            )
            items.unpersist()
        # Matches are deduplicated, so each text has at most one row per shard however often it occurs.
        agg_exprs = alias_expressions(
            item_ids="flatten(collect_list(item_ids))",
            spans="flatten(collect_list(spans))",
        )
        matches_by_digest = materialize_step(
            reduce(DataFrame.union, shard_matches).groupBy("digest").agg(*agg_exprs)
        )
    keyed_docs = docs.select(struct("*").alias("document"), digest)
    joined = join_lookups(
        keyed_docs, (matches_by_digest, ["digest"]), spread_by=["string(document)"]
    )
    return joined.select("document.*", struct("item_ids", "spans").alias(output_col))


def _broadcast(items: DataFrame) -> Broadcast:
    return items.sparkSession.sparkContext.broadcast(items.toArrow())


def _empty_match_result() -> Column:
    return from_json(lit("{}"), _MATCH_DDL)


@lru_cache(maxsize=1)
def _automaton(items: Broadcast, window: int) -> BenchmarkAutomaton:
    return BenchmarkAutomaton(items.value, window)


def _scan_texts(items: Broadcast, window: int, prior_matches_col: Column) -> Column:
    @arrow_udf(_MATCH_DDL)
    def scan(texts: pa.Array, prior_matches: pa.Array) -> pa.Array:
        automaton = _automaton(items, window)
        batches = rebatch_by_bytes(
            [pa.record_batch({"text": texts, "found": prior_matches})]
        )
        return pa.concat_arrays(
            [
                _find_matches(
                    automaton, TextBatch.of(b["text"]), b["found"].to_pylist()
                )
                for b in batches
            ]
        )

    return scan("text", prior_matches_col)


def _find_matches(
    automaton: BenchmarkAutomaton, texts: TextBatch, prior_matches: list[dict]
) -> pa.Array:
    words = texts.words(_SEPARATORS)
    hit_mask = np.zeros(len(words.starts), bool)
    item_ids_by_row = [set(prior["item_ids"] or ()) for prior in prior_matches]
    for offset, prior in zip(words.bounds, prior_matches):
        for span in prior["spans"] or ():
            hit_mask[offset + span["first_word"] :][: span["n_words"]] = True
    for first_word, width, item_ids in automaton.matches(words):
        hit_mask[first_word : first_word + width] = True
        item_ids_by_row[words.owners[first_word]].update(item_ids)
    hit_counts = np.bincount(words.owners[hit_mask], minlength=len(texts)).tolist()
    results = [
        (
            n_words,
            n_hit,
            sorted(item_ids_by_row[row]),
            list(_iter_match_spans(texts, words, hit_mask, row)) if n_hit else [],
        )
        for row, (n_words, n_hit) in enumerate(zip(words.counts.tolist(), hit_counts))
    ]
    return pa.array(results, _MATCH_TYPE)


def _iter_match_spans(
    texts: TextBatch, words: WordBatch, hit_mask: np.ndarray, row: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the spans of matched words in one text, converting word indices to character offsets via byte offsets."""
    offset, end = words.bounds[row : row + 2]
    runs = np.flatnonzero(
        np.diff(hit_mask[offset:end], prepend=False, append=False)
    ).reshape(-1, 2)
    byte_pos, stop = texts.bounds[row], 0
    for start_word, stop_word in runs.tolist():
        start_byte = words.starts[offset + start_word]
        stop_byte = words.stops[offset + stop_word - 1]
        start = stop + len(texts.data[byte_pos:start_byte].decode(errors="replace"))
        byte_pos = stop_byte
        stop = start + len(texts.data[start_byte:stop_byte].decode(errors="replace"))
        yield start, stop, start_word, stop_word - start_word
