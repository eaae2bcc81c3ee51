"""Detect benchmark items in a corpus, even when their numbers, names or units have been changed.

Sliding windows over the item and document templates (see ``templates``) are joined on their hashes. A Bloom
filter of bounded size prunes nearly all corpus windows before the join, so the corpus is scanned once and
never shuffled. Aligned matches are then checked for slot consistency.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm import arrays
from playmart.llm.arrays import Batches
from playmart.llm.frames import exclude_doc_ids, written_steps
from playmart.llm.templates import TermKind, Templates, build_templates
from playmart.operators.relational import flag_matches, skew_join
from playmart.scratch import materialize

WINDOW = 8
MIN_MATCHED_TERMS = 13
MIN_TEMPLATE_TERMS = 5
MAX_ITEMS_PER_WINDOW = 5

_CHUNK_BYTES = 1 << 20
_MAX_FILTER_WORDS = 1 << 21

_WINDOWS_SCHEMA = "version long, at int, template long, terms array<long>"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_matched: int = MIN_MATCHED_TERMS,
    min_template_terms: int = MIN_TEMPLATE_TERMS,
    max_items_per_window: int = MAX_ITEMS_PER_WINDOW,
) -> DataFrame:
    """Return one row per document (``doc_id``, ``text``) and benchmark item (``item_id``, ``text``) found in it.

    An item has leaked if matching windows of ``window`` terms cover ``min_matched`` of its terms, or all of them
    for a shorter item. Case and punctuation are ignored. Windows with changed slots count only if the slots are
    consistent across the aligned passage: values repeated in the item are also repeated in the document, and
    distinct names stay distinct. A window that is mostly slots also requires surrounding literal terms: half of
    the passage length or of ``min_matched``, whichever is smaller. If such windows fail these checks, the
    remaining windows are evaluated without them.

    Items with fewer than ``min_template_terms`` terms have no slots and only match verbatim. A passage shared by
    more than ``max_items_per_window`` distinct item templates, such as an instruction, is ignored as boilerplate.
    Items containing it must match on their other windows, or in full if they have no others.

    The output columns are ``doc_id``, ``item_id``, ``matched_terms``, ``coverage`` (the fraction of the item matched)
    and ``reparameterised`` (whether that coverage relies on changed slots). Null or empty texts and documents with
    a null id never match, and empty input returns no rows. Texts can be of any length. Rows that share an id,
    identical or not, are deduplicated to their best match. Other columns are ignored.
    """
    with written_steps(docs.sparkSession) as scope:
        items_df = _select_versioned_texts(benchmark, "item_id")
        schema = f"id {items_df.dtypes[0][1]}, {_WINDOWS_SCHEMA}, kinds array<tinyint>, item_terms int, whole long"
        raw_windows_df = materialize(
            items_df.mapInArrow(
                partial(_item_windows, window, min_template_terms), schema
            ).distinct()
        )
        item_windows_df = materialize(
            _drop_boilerplate(raw_windows_df, max_items_per_window, min_matched)
        )
        num_windows, widths = item_windows_df.agg(
            F.count("*"), F.collect_set(F.size("terms"))
        ).first()

        texts_df = _select_versioned_texts(docs, "doc_id").where("id IS NOT NULL")
        extract_windows = partial(
            _document_windows,
            sorted(widths),
            _BloomFilter.of(item_windows_df, num_windows),
        )
        doc_windows_df = texts_df.mapInArrow(
            extract_windows, f"id {texts_df.dtypes[0][1]}, {_WINDOWS_SCHEMA}"
        )
        doc_windows_df = doc_windows_df.toDF(
            "doc_id", "doc_version", "found_at", "template", "found"
        )
        coverage_df = _count_covered_terms(
            skew_join(
                doc_windows_df,
                item_windows_df.withColumnRenamed("id", "item_id"),
                "template",
            ),
            min_matched,
        )

        leaks_df = coverage_df.where("matched_terms >= needed")
        metrics_sql = "matched_terms, matched_terms / item_terms AS coverage, verbatim < matched_terms AS reparameterised"
        best_matches_df = leaks_df.groupBy("doc_id", "item_id").agg(
            F.expr(f"max(struct({metrics_sql})) AS best")
        )
        return scope.keep(best_matches_df.select("doc_id", "item_id", "best.*"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows of ``docs`` whose id is reported by ``find_leaks``, preserving all columns."""
    return exclude_doc_ids(docs, find_leaks(docs, benchmark, **options))


def _select_versioned_texts(df: DataFrame, id_column: str) -> DataFrame:
    return df.select(
        F.col(id_column).alias("id"), F.xxhash64("text").alias("version"), "text"
    )


def _drop_boilerplate(
    windows_df: DataFrame, max_items_per_window: int, min_matched: int
) -> DataFrame:
    """Drop boilerplate windows and add ``needed``, the number of matched terms required for each item.

    Items that are entirely boilerplate keep their windows. Windows that are mostly slots can match by chance,
    so they are not used to detect boilerplate.
    """
    mostly_literal_df = windows_df.where(
        f"2 * size(filter(kinds, kind -> kind != {TermKind.LITERAL})) <= size(kinds)"
    )
    shared_df = (
        mostly_literal_df.groupBy("template")
        .agg(F.count_distinct("whole").alias("wholes"))
        .where(f"wholes > {max_items_per_window}")
    )
    boilerplate_df = (
        skew_join(mostly_literal_df, shared_df, "template", "left_semi")
        .select("version", "at")
        .distinct()
    )
    flagged_df = flag_matches(
        windows_df, boilerplate_df, ["version", "at"], "is_shared"
    )
    positions_df = flagged_df.where("NOT is_shared").selectExpr(
        "version", "explode(sequence(at, at + size(terms) - 1)) AS place"
    )
    thresholds_df = positions_df.groupBy("version").agg(
        F.expr(f"least(count(DISTINCT place), {min_matched}) AS needed")
    )
    filtered_df = flagged_df.join(thresholds_df, "version", "left").where(
        "NOT is_shared OR needed IS NULL"
    )
    return filtered_df.withColumn("needed", F.coalesce("needed", "item_terms")).drop(
        "is_shared", "whole"
    )


def _count_covered_terms(matches_df: DataFrame, min_matched: int) -> DataFrame:
    """For each document-item pair, count the item terms covered by slot-consistent windows and by verbatim windows.

    Windows are grouped by the alignment offset between the two texts, so group size is bounded by item length.
    """
    pair_keys = ("doc_id", "doc_version", "item_id", "version", "item_terms", "needed")
    windows_df = matches_df.withColumn(
        "places", F.expr("sequence(at, at + size(terms) - 1)")
    ).selectExpr(
        *pair_keys,
        "found_at - at AS shift",
        "places",
        "terms = found AS is_verbatim",
        f"filter(arrays_zip(kinds, terms, found, places), slot -> slot.kinds != {TermKind.LITERAL}) AS slots",
    )
    is_mostly_literal = "2 * size(slots) <= size(places)"
    passages_df = windows_df.groupBy(*pair_keys, "shift").agg(
        F.expr("array_distinct(flatten(collect_set(slots))) AS slots"),
        F.expr("array_distinct(flatten(collect_set(places))) AS places"),
        F.expr(
            f"array_distinct(flatten(collect_set(slots) FILTER (WHERE {is_mostly_literal}))) AS wordy_slots"
        ),
        F.expr(
            f"array_distinct(flatten(collect_set(places) FILTER (WHERE {is_mostly_literal}))) AS wordy_places"
        ),
        F.expr(
            "array_distinct(flatten(collect_set(places) FILTER (WHERE is_verbatim))) AS verbatim"
        ),
    )
    # Unchanged names count as literals.
    literal_count_sql = f"size(places) - size(filter(slots, slot -> slot.kinds != {TermKind.NAME} OR slot.terms != slot.found))"
    covered_sql = f"""CASE
        WHEN 2 * ({literal_count_sql}) >= least(size(places), {min_matched}) AND {_slot_consistency_sql("slots")} THEN places
        WHEN {_slot_consistency_sql("wordy_slots")} THEN wordy_places
        ELSE array() END"""
    non_verbatim_sql = f"array_except({covered_sql}, verbatim)"
    positions_df = passages_df.selectExpr(
        *pair_keys,
        "size(verbatim) AS exact",
        f"posexplode(verbatim || {non_verbatim_sql}) AS (n, place)",
    )
    return positions_df.groupBy(*pair_keys).agg(
        F.expr("size(collect_set(place)) AS matched_terms"),
        F.expr("size(collect_set(place) FILTER (WHERE n < exact)) AS verbatim"),
    )


def _slot_consistency_sql(slots_sql: str) -> str:
    """Build a SQL predicate checking that the document repeats the item's repeated slots and keeps distinct names distinct."""
    name_slots_sql = f"filter({slots_sql}, slot -> slot.kinds = {TermKind.NAME})"
    return f"{_functional_dependency_sql(slots_sql, 'terms')} AND {_functional_dependency_sql(name_slots_sql, 'found')}"


def _functional_dependency_sql(slots_sql: str, key_field: str) -> str:
    """Build a SQL predicate checking that ``key_field`` (``terms`` or ``found``) uniquely determines the other field."""
    pair_hashes_sql = (
        f"transform({slots_sql}, slot -> xxhash64(slot.terms, slot.found))"
    )
    return f"size(array_distinct({pair_hashes_sql})) = size(array_distinct({slots_sql}.{key_field}))"


@dataclass(frozen=True)
class _BloomFilter:
    """Blocked Bloom filter that sets three bits in one 64-bit word per template hash.

    The size is capped at 16 MB. Beyond that, more entries only raise the false positive rate.
    """

    words: Broadcast

    @classmethod
    def of(cls, windows_df: DataFrame, num_windows: int) -> "_BloomFilter":
        num_words = min(_MAX_FILTER_WORDS, 8 << num_windows.bit_length())
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(template, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
        word_masks = windows_df.groupBy(
            F.expr(f"shiftright(template, 16) & {num_words - 1} AS word")
        )
        word_masks = word_masks.agg(F.expr(f"bit_or({bitmask_sql}) AS bits")).toArrow()
        words = np.zeros(num_words, np.int64)
        words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
        return cls(windows_df.sparkSession.sparkContext.broadcast(words))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indexes of the template ``hashes`` that may be in the filter."""
        words = self.words.value.take(hashes >> 16 & len(self.words.value) - 1)
        candidates = np.flatnonzero(words)
        for shift in (40, 46, 52):
            candidates = candidates[
                words[candidates] >> (hashes[candidates] >> shift & 63) & 1 == 1
            ]
        return candidates


def _iter_chunk_templates(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, Templates, bool]]:
    """Yield ``(keys, templates, by_phrase)`` for both tokenizations of each chunk, each with distinct ``version`` values."""
    for chunk in arrays.text_chunks(batches, _CHUNK_BYTES):
        for by_phrase, templates in zip(
            (False, True), build_templates(chunk["text"]), strict=True
        ):
            keys = pa.record_batch(
                {"id": chunk["id"], "version": chunk["version"].to_numpy() ^ by_phrase}
            )
            yield keys, templates, by_phrase


def _item_windows(window: int, min_template_terms: int, batches: Batches) -> Batches:
    """Yield the sliding windows of each item. An item shorter than ``window`` forms a single window."""
    for chunk, templates, by_phrase in _iter_chunk_templates(batches):
        lengths = np.diff(templates.offsets).astype(np.int32)
        item_hashes = templates.wholes().view(np.int64)
        widths = np.minimum(lengths, window)
        for width in np.unique(widths[lengths > 0]).tolist():
            for variant, (kinds, hashes, is_new) in enumerate(templates.windows(width)):
                starts, text_indexes = templates.locate(np.flatnonzero(is_new), width)
                is_eligible = (widths[text_indexes] == width) & (
                    lengths[text_indexes]
                    >= (min_template_terms if variant or by_phrase else 0)
                )
                starts = starts[is_eligible]
                text_indexes = text_indexes[is_eligible]
                columns = _window_columns(
                    chunk, templates, hashes, starts, text_indexes, width
                )
                columns["kinds"] = _window_lists(kinds.view(np.int8), starts, width)
                yield pa.record_batch(
                    columns
                    | {
                        "item_terms": lengths[text_indexes],
                        "whole": item_hashes[text_indexes],
                    }
                )


def _document_windows(
    widths: list[int], bloom_filter: _BloomFilter, batches: Batches
) -> Batches:
    for chunk, templates, _ in _iter_chunk_templates(batches):
        for width in widths:
            for _, hashes, is_new in templates.windows(width):
                starts = np.flatnonzero(is_new)
                starts, text_indexes = templates.locate(
                    starts[bloom_filter.passing(hashes[starts].view(np.int64))], width
                )
                if len(starts):
                    yield pa.record_batch(
                        _window_columns(
                            chunk, templates, hashes, starts, text_indexes, width
                        )
                    )


def _window_columns(
    chunk: pa.RecordBatch,
    templates: Templates,
    hashes: np.ndarray,
    starts: np.ndarray,
    text_indexes: np.ndarray,
    width: int,
) -> dict[str, pa.Array | np.ndarray]:
    return {
        "id": chunk["id"].take(text_indexes),
        "version": chunk["version"].take(text_indexes),
        "at": (starts - templates.offsets[text_indexes]).astype(np.int32),
        "template": hashes[starts].view(np.int64),
        "terms": _window_lists(templates.values.view(np.int64), starts, width),
    }


def _window_lists(values: np.ndarray, starts: np.ndarray, width: int) -> pa.ListArray:
    return arrays.list_array(
        values[starts[:, None] + np.arange(width)].ravel(),
        np.arange(len(starts) + 1) * width,
    )
