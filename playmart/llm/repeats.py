"""Exact substring deduplication: use suffix arrays to remove passages that occur in an earlier document.

No single task can sort the suffixes of a whole corpus, and shuffling a row per suffix would multiply its size.
The corpus is therefore split into fragments so that identical windows are always co-located (see ``fragments``):

1. Shuffle the hashes of all anchors. Only text around an anchor shared by two documents can be a duplicate.
2. Shuffle that text as fragments, keyed by anchor. Identical fragments of a hot anchor are combined map-side.
3. Deduplicate the fragments and suffix-sort those of each anchor, which makes identical windows adjacent.
4. Shuffle the later occurrences back by document and merge them into spans.

Anchors only determine where bytes are compared, so hash collisions affect performance but not correctness. Exact
duplicate documents are detected by SHA-256, and only the first of each group is included in the search.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm import fragments
from playmart.llm.arrays import Batches
from playmart.llm.fragments import (
    ANCHOR_DTYPE,
    MATCH_DTYPE,
    UNDECIDED,
    Fragmenter,
    document_key,
)
from playmart.llm.frames import let, shuffle_partitions, written_steps
from playmart.llm.packing import Producer, RecordBuckets, Records, buffer_records
from playmart.operators.relational import broadcast_if_small, skew_join
from playmart.scratch import materialize

MIN_LENGTH = 50
HOT_ANCHOR_COUNT = 10_000

# Hot anchors are estimated from a 1-in-16 sample of documents, and at most 8 MB of them are broadcast.
# The choice of hot anchors affects how work is distributed, never the result.
_SAMPLE_ONE_IN = 16
_MAX_HOT_ANCHORS = 1_000_000

_SCANNED_BYTES_PER_BUCKET = 12 << 20
_COMPARED_BYTES_PER_BUCKET = 3 << 20

# Match hex-encoded UTF-8: continuation bytes at the start, or a lead byte with too few of them at the end.
_LEADING_PARTIAL_CHAR_PATTERN = "^([89AB].)+"
_TRAILING_PARTIAL_CHAR_PATTERN = "([CD].|E.([89AB].)?|F.([89AB].){0,2})$"

_SPANS_SCHEMA = "doc_id long, version int, spans array<struct<start: int, end: int>>"


def remove_repeated_spans(
    docs: DataFrame, min_length: int = MIN_LENGTH, hot_threshold: int = HOT_ANCHOR_COUNT
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs in a document with a smaller id.

    ``docs`` has an integer ``doc_id`` and a ``text``, which is treated as UTF-8. The result has one row per
    input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (zero-based, end-exclusive byte
    offsets), the binary ``pieces`` around them, and ``other``, a struct of all input columns except the text.

    Substrings are matched against the original input and never cross document boundaries. Null texts are treated
    as empty, and texts may have any length. Repeats within a text or between rows with the same id are ignored,
    and rows with a null id are excluded from matching. The work for an anchor that occurs more than about
    ``hot_threshold`` times is spread over all tasks. Empty input produces an empty result.
    """
    if min_length < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.hash("text").alias("version"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        F.struct("*").dropFields("text").alias("other"),
    )
    texts = rows.where("doc_id IS NOT NULL").select(
        "doc_id", "version", F.lit(0).alias("start"), "text"
    )
    with written_steps(docs.sparkSession) as scope:
        duplicates = materialize(_exact_duplicate_spans(texts, min_length))
        texts = texts.join(
            broadcast_if_small(duplicates, duplicates.count()),
            ["doc_id", "version"],
            "left_anti",
        )
        fragmenter = Fragmenter(min_length)
        search = _RepeatSearch(
            fragmenter, _broadcast_hot_anchors(texts, fragmenter, hot_threshold)
        )
        candidates = _join_spans(
            texts, materialize(search.suspect_spans(texts)), "inner"
        )
        passages = materialize(
            candidates.select(
                "doc_id", "version", F.inline(let(F.col("text"), _inside_spans))
            )
        )
        repeated = scope.keep(search.repeated_spans(passages).union(duplicates))
    annotated = _join_spans(rows, repeated, "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    pieces = let(F.col("text"), _outside_spans).alias("pieces")
    return annotated.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "spans",
        pieces,
        "other",
    )


def deduplicate_passages(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return all rows and columns of ``docs``, with each text deduplicated by ``remove_repeated_spans``.

    The only additional bytes dropped are partial UTF-8 characters at span boundaries. Null texts become empty.
    """
    deduplicated_text = F.array_join(
        F.transform("pieces", _trim_partial_characters), ""
    )
    columns = (f"`{name.replace('`', '``')}`" for name in docs.columns)
    return (
        remove_repeated_spans(docs, min_length)
        .select("other.*", deduplicated_text.alias("text"))
        .select(*columns)
    )


def _trim_partial_characters(piece: Column) -> Column:
    """Decode UTF-8 bytes to a string, dropping any partial character at either end."""

    def count_partial_bytes(position: int, pattern: str) -> Column:
        return F.length(
            F.unhex(
                F.regexp_extract(F.hex(F.substring(piece, position, 3)), pattern, 0)
            )
        )

    leading = count_partial_bytes(1, _LEADING_PARTIAL_CHAR_PATTERN)
    trailing = count_partial_bytes(-3, _TRAILING_PARTIAL_CHAR_PATTERN)
    return F.substring(piece, leading + 1, F.length(piece) - leading - trailing).cast(
        "string"
    )


def _exact_duplicate_spans(texts: DataFrame, min_length: int) -> DataFrame:
    """Return a full-length span for each exact duplicate of an earlier document. These add no new substrings."""
    digests = texts.selectExpr(
        "doc_id", "version", "length(text) AS size", "sha2(text, 256) AS digest"
    )
    digests = materialize(digests.where(f"size >= {min_length}"))
    id_ranges = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    duplicates = skew_join(
        digests, id_ranges.where("first_id < last_id"), "digest"
    ).where("doc_id > first_id")
    return duplicates.selectExpr(
        "doc_id", "version", "array(struct(0 AS start, size AS end)) AS spans"
    ).distinct()


def _join_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join spans to texts with a shuffle hash join, to avoid sorting the texts."""
    return texts.join(spans.hint("shuffle_hash"), ["doc_id", "version"], how)


def _inside_spans(text: Column) -> Column:
    def extract_passage(span: Column) -> Column:
        content = F.substring(text, span.start + 1, span.end - span.start)
        return F.struct(span.start.alias("start"), content.alias("text"))

    return F.transform("spans", extract_passage)


def _outside_spans(text: Column) -> Column:
    starts = F.array_prepend("spans.end", 0)
    ends = F.array_append("spans.start", F.length(text))
    return F.zip_with(
        starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
    )


def _broadcast_hot_anchors(
    texts: DataFrame, fragmenter: Fragmenter, hot_threshold: int
) -> Broadcast:
    def count_anchors(batches: Batches) -> Batches:
        for records in buffer_records(fragmenter.scan(batches, ANCHOR_DTYPE)):
            anchors, counts = np.unique(records["anchor"], return_counts=True)
            yield pa.record_batch(
                {
                    "anchor": anchors[counts > 1].view(np.int64),
                    "seen": counts[counts > 1],
                }
            )

    sample = texts.where(f"pmod(xxhash64(doc_id), {_SAMPLE_ONE_IN}) = 0")
    totals = (
        sample.mapInArrow(count_anchors, "anchor long, seen long")
        .groupBy("anchor")
        .agg(F.sum("seen").alias("seen"))
    )
    hottest = (
        totals.where(F.col("seen") * _SAMPLE_ONE_IN > hot_threshold)
        .orderBy(F.desc("seen"))
        .limit(_MAX_HOT_ANCHORS)
    )
    return texts.sparkSession.sparkContext.broadcast(
        np.sort(hottest.toArrow()["anchor"].to_numpy().view(np.uint64))
    )


def _plan_buckets(
    texts: DataFrame, dtype: np.dtype, bytes_per_bucket: int
) -> RecordBuckets:
    num_buckets = (
        texts.agg(F.sum(F.length("text"))).first()[0] or 0
    ) // bytes_per_bucket + 1
    return RecordBuckets.at_least(
        dtype, _partition_key, num_buckets, shuffle_partitions(texts.sparkSession)
    )


@dataclass(frozen=True)
class _RepeatSearch:
    """Two-pass search over rows of ``doc_id``, ``version``, ``start`` and ``text``. Each pass returns spans per text."""

    fragmenter: Fragmenter
    hot_anchors: Broadcast

    def suspect_spans(self, texts: DataFrame) -> DataFrame:
        """Return candidate spans covering every window whose anchor is hot or occurs in another document."""
        buckets = _plan_buckets(texts, ANCHOR_DTYPE, _SCANNED_BYTES_PER_BUCKET)
        # 32 bits distinguish anchors well enough within a bucket, and the zeroed high bits compress well.
        unused_bits = max(0, 32 - buckets.count.bit_length())

        def find_candidates(records: np.ndarray) -> Records:
            yield fragments.to_match_records(
                records.compress(
                    fragments.shared_anchor_mask(records) | (records["anchor"] == 0)
                )
            )

        return self._spans(
            texts, partial(self._anchors, unused_bits), buckets, find_candidates
        )

    def repeated_spans(self, passages: DataFrame) -> DataFrame:
        """Return spans covering every window that occurs in an earlier document."""
        buckets = _plan_buckets(
            passages, self.fragmenter.dtype, _COMPARED_BYTES_PER_BUCKET
        )

        def find_repeats(records: np.ndarray) -> Records:
            resolved = records.compress(records["source"] != UNDECIDED)
            yield fragments.to_match_records(resolved, resolved["source"])
            yield from self.fragmenter.compare(
                records.compress(records["source"] == UNDECIDED)
            )

        return self._spans(passages, self._fragments, buckets, find_repeats)

    def _anchors(self, unused_bits: int, batches: Batches) -> Records:
        for records in self.fragmenter.scan(batches, ANCHOR_DTYPE):
            records["anchor"] = np.where(
                self._is_hot(records), 0, records["anchor"] >> unused_bits
            )
            yield records

    def _fragments(self, batches: Batches) -> Records:
        """Yield a task's fragments, splitting those with a hot anchor into windows that each act as their own anchor."""
        for records in buffer_records(
            self.fragmenter.scan(batches, self.fragmenter.dtype)
        ):
            remaining, matches = self.fragmenter.thinned(records)
            is_hot = self._is_hot(remaining)
            # As the corpus grows, more anchors are globally hot without being frequent in any single task.
            hot, duplicates = self.fragmenter.combine(remaining.compress(is_hot))
            yield from (
                remaining.compress(~is_hot),
                self._decided(matches),
                self._decided(duplicates),
            )
            for windows in self.fragmenter.recut(hot, self.fragmenter.length):
                distinct, matches = self.fragmenter.combine(windows)
                yield from (distinct, self._decided(matches))

    def _decided(self, matches: np.ndarray) -> np.ndarray:
        return fragments.convert_records(
            matches, self.fragmenter.dtype, source=matches["source"]
        )

    def _is_hot(self, records: np.ndarray) -> np.ndarray:
        hot = self.hot_anchors.value
        anchors = records["anchor"]
        if not len(hot):
            return np.zeros(len(anchors), bool)
        return hot.take(np.searchsorted(hot, anchors), mode="clip") == anchors

    def _spans(
        self,
        texts: DataFrame,
        producer: Producer,
        buckets: RecordBuckets,
        matcher: Callable[[np.ndarray], Records],
    ) -> DataFrame:
        """Fill ``buckets`` from the texts, run ``matcher`` on each, and merge matched windows into spans per text."""
        by_document = RecordBuckets(
            MATCH_DTYPE, document_key, buckets.count, buckets.tasks
        )

        def find_matches(batches: Batches) -> Records:
            return (
                matches
                for records in buckets.each(batches)
                for matches in matcher(records)
            )

        def merge_spans(batches: Batches) -> Batches:
            return (
                merged
                for matches in by_document.each(batches)
                for merged in self.fragmenter.spans(matches)
            )

        return by_document.fill(buckets.fill(texts, producer), find_matches).mapInArrow(
            merge_spans, _SPANS_SCHEMA
        )


def _partition_key(records: np.ndarray) -> np.ndarray:
    """Key records by anchor. Records that need no co-location have anchor 0 and are keyed by document instead."""
    return np.where(records["anchor"] == 0, document_key(records), records["anchor"])
